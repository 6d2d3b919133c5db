"""Ordered scans within groups that stay parallel when one group is huge.

``Window.partitionBy(key)`` sends every row of a key to one task.  The visit log
has a crawler cookie holding a tenth of all rows (and any key may hold far more),
so per-visitor row numbers, lags and running totals are computed differently:

1. Range-partition the rows on (group key, order key) into ``chunks`` slices.  A
   hot group spans several consecutive slices, each of bounded size.
2. Inside each slice, run an ordinary window over (slice, group).
3. A group that continues from earlier slices needs what came before it.  Only
   the first and last group of each slice can cross a slice boundary, so the
   carried totals form a table of at most 2 x ``chunks`` rows, which is
   broadcast back: its size is bounded by the slice count, not by the data.

The rows are stored once with their slice number, as compressed columns in the
session's checkpoint folder.  Without that, the two branches that use the number
(the windows and the boundary totals) could each read the range shuffle in a
different way (adaptive execution coalesces or localises shuffle reads per
consumer), and ``spark_partition_id`` would then disagree between them.  Only the
caller's columns are shuffled and stored; what is derived from them comes after.

The order is ascending with NULLs last on each listed column.  Callers encode a
descending order by ordering on a transformed column (for example
:func:`paidtrail.functions.descending_time_key`).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paidtrail.functions.predicates import null_last_key
from paidtrail.llm.storage import stored

_G, _O, _C = "_seq_group", "_seq_order", "_seq_chunk"
_FIRST, _LAST, _N, _RN = "_seq_first", "_seq_last", "_seq_n", "_seq_rn"


def default_chunks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ordered_scan(df: DataFrame, keys: Sequence[str], order: Sequence[str], *,
                 row_number: str | None = None,
                 sums: Mapping[str, Column] | None = None,
                 maxes: Mapping[str, Column] | None = None,
                 mins: Mapping[str, Column] | None = None,
                 lags: Mapping[str, str] | None = None,
                 chunks: int | None = None) -> DataFrame:
    """Add per-group sequence columns to ``df``.

    * ``row_number``: name of a 1-based position within the group.
    * ``sums`` / ``maxes`` / ``mins``: running aggregates of an expression over the
      rows up to and including the current one.
    * ``lags``: value of a column on the previous row of the group (NULL on the
      first row).

    Rows that tie on every order column take their positions in any order.
    NULL keys form one group.
    """
    sums, maxes, mins, lags = dict(sums or {}), dict(maxes or {}), dict(mins or {}), dict(lags or {})
    n = chunks or default_chunks(df)
    src = {name: f"_seq_src_{i}" for i, name in enumerate([*sums, *maxes, *mins])}

    group, position = F.struct(*[F.col(k) for k in keys]), F.struct(*null_last_key(*order))
    ranged = stored(df.repartitionByRange(n, group, position).withColumn(_C, F.spark_partition_id())) \
        .withColumns({_G: group, _O: position, **{src[name]: expr for name, expr in {**sums, **maxes, **mins}.items()}})

    # Within each slice: an ordinary window over (slice, group).
    w = Window.partitionBy(_C, _G).orderBy(_O)
    cum = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn(_RN, F.row_number().over(w))
    for name in sums:
        local = local.withColumn(name, F.sum(src[name]).over(cum))
    for name in maxes:
        local = local.withColumn(name, F.max(src[name]).over(cum))
    for name in mins:
        local = local.withColumn(name, F.min(src[name]).over(cum))
    for name, column in lags.items():
        local = local.withColumn(name, F.lag(column).over(w))

    # Totals of the groups on slice edges; at most two groups per slice.
    bounds = ranged.groupBy(_C).agg(F.min(_G).alias(_FIRST), F.max(_G).alias(_LAST))
    edges = ranged.join(F.broadcast(bounds), _C) \
        .where((F.col(_G) == F.col(_FIRST)) | (F.col(_G) == F.col(_LAST)))
    aggs = [F.count(F.lit(1)).alias(_N)]
    aggs += [F.sum(src[name]).alias(f"_tot_{name}") for name in sums]
    aggs += [F.max(src[name]).alias(f"_tot_{name}") for name in maxes]
    aggs += [F.min(src[name]).alias(f"_tot_{name}") for name in mins]
    aggs += [F.max_by(column, _O).alias(f"_tot_{name}") for name, column in lags.items()]
    stats = edges.groupBy(_C, _G).agg(*aggs)

    before = Window.partitionBy(_G).orderBy(_C).rowsBetween(Window.unboundedPreceding, -1)
    prev = Window.partitionBy(_G).orderBy(_C)
    offsets = stats.select(
        _C, _G,
        F.coalesce(F.sum(_N).over(before), F.lit(0)).alias("_off_rn"),
        *[F.coalesce(F.sum(f"_tot_{name}").over(before), F.lit(0)).alias(f"_off_{name}") for name in sums],
        *[F.max(f"_tot_{name}").over(before).alias(f"_off_{name}") for name in maxes],
        *[F.min(f"_tot_{name}").over(before).alias(f"_off_{name}") for name in mins],
        *[F.lag(f"_tot_{name}").over(prev).alias(f"_off_{name}") for name in lags],
    )

    out = local.join(F.broadcast(offsets), [_C, _G], "left")
    first_here = F.col(_RN) == 1
    cols = {}
    if row_number:
        cols[row_number] = (F.col(_RN) + F.coalesce(F.col("_off_rn"), F.lit(0))).cast("long")
    for name in sums:
        cols[name] = F.col(name) + F.coalesce(F.col(f"_off_{name}"), F.lit(0))
    for name in maxes:
        cols[name] = F.greatest(F.col(name), F.col(f"_off_{name}"))
    for name in mins:
        cols[name] = F.least(F.col(name), F.col(f"_off_{name}"))
    for name in lags:
        cols[name] = F.when(first_here, F.col(f"_off_{name}")).otherwise(F.col(name))
    out = out.withColumns(cols)
    drop = [c for c in out.columns if c.startswith("_seq_") or c.startswith("_off_")]
    return out.drop(*drop)
