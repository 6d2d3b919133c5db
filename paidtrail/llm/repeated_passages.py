"""Removal of long passages that occur more than once in a corpus.

A window is ``WINDOW`` consecutive words of one text.  Every word inside a window that also
starts anywhere else is removed.  Windows overlap almost fully, so they do not travel
one by one:

1. The minimiser of a window is the smallest code among its runs of five words.  Equal windows
   have equal minimisers, so a window whose minimiser stands at one place only is not repeated.
   The minimisers are counted first, and most text never has to travel.
2. Of the rest, consecutive windows with the same minimiser travel as one string of text to the
   minimiser's bucket.
3. Each bucket cuts its strings into windows again, sorts them and counts equal ones.  A
   string that several texts of a slice share is sent once, with its number.
4. The repeated ranges go back by the string's code, which each text knows for its own runs.

A null text has no words.  Equal rows repeat each other's windows and get the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paidtrail.llm import words as W

WINDOW, MINIMISER = 35, 5


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def _runs(found: W.Words) -> tuple[np.ndarray, ...]:
    """Runs of windows with one minimiser: it, the run's code, its first word and the word after it."""
    _, at = found.windows(WINDOW)
    if not len(at):
        return (np.zeros(0, np.uint64),) * 2 + (at, at)
    short, place = found.windows(MINIMISER)
    least = np.full(len(found.codes), np.iinfo(np.uint64).max, dtype=np.uint64)
    least[place] = short
    width, wanted = 1, WINDOW - MINIMISER + 1
    while width < wanted:
        step = min(width, wanted - width)
        least[:-step] = np.minimum(least[:-step], least[step:])
        width += step
    least = least[at]
    new = np.ones(len(at), dtype=bool)
    new[1:] = (np.diff(at) != 1) | (least[1:] != least[:-1])
    first = at[new]
    end = at[np.append(np.flatnonzero(new)[1:] - 1, len(at) - 1)] + WINDOW
    return least[new], W.run_codes(found.codes, first, end), first, end


def _minimisers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Minimiser of each run, and at how many places of the run it stands."""
    for batch in batches:
        keys = batch.column(0).to_numpy()
        for row, data, offsets in W.slices(batch.column(1)):
            found = W.words(data, offsets)
            bucket, _, first, end = _runs(found)
            if not len(bucket):
                continue
            codes = np.zeros(len(found.codes), dtype=np.uint64)
            short, place = found.windows(MINIMISER)
            codes[place] = short
            length = end - first - MINIMISER + 1
            begin = np.cumsum(length) - length
            same = codes[np.arange(length.sum()) + np.repeat(first - begin, length)] == np.repeat(bucket, length)
            yield pa.record_batch([keys[row + found.text_of_word()[first]], bucket.view(np.int64),
                                   np.add.reduceat(same, begin, dtype=np.int64)], names=["key", "bucket", "n"])


def _common_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
    """Words of each slice, its first row, and those runs whose minimiser stands at several places."""
    common = np.unique(batch.column("_buckets").flatten().to_numpy()).view(np.uint64)
    for row, data, offsets in W.slices(batch.column("text")):
        found = W.words(data, offsets)
        runs = _runs(found)
        wanted = np.isin(runs[0], common)
        if wanted.any():
            yield row, found, *(column[wanted] for column in runs)


def _strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct runs of each slice: minimiser, code, text and how often."""
    for batch in batches:
        for _, found, bucket, run, first, end in _common_runs(batch):
            run, once, n = np.unique(run, return_index=True, return_counts=True)
            begin, length = found.starts[first[once]], found.ends[end[once] - 1] - found.starts[first[once]]
            upto = np.zeros(len(run) + 1, dtype=np.int32)
            np.cumsum(length, out=upto[1:])
            taken = found.data[np.arange(upto[-1]) + np.repeat(begin - upto[:-1], length)]
            text = pa.StringArray.from_buffers(len(run), pa.py_buffer(upto), pa.py_buffer(taken))
            yield pa.record_batch([bucket[once].view(np.int64), run.view(np.int64), text, n],
                                  names=["bucket", "run", "text", "n"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of each run, as ranges.  Rows come sorted by bucket."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        bucket = batch.column(0).to_numpy()
        cut = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
        if cut:  # all buckets before the last one are complete
            yield from _count(pa.Table.from_batches([*waiting, batch.slice(0, cut)]))
            waiting = []
        waiting.append(batch.slice(cut))
    if waiting:
        yield from _count(pa.Table.from_batches(waiting))


def _count(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    rows = rows.combine_chunks()
    bucket, run, n = (rows[c].to_numpy() for c in ("bucket", "run", "n"))
    codes, owners, places = [], [], []
    for row, data, offsets in W.slices(rows["text"]):
        found = W.words(data, offsets)
        code, at = found.windows(WINDOW)
        text = found.text_of_word()[at]
        codes.append(code)
        owners.append(text + row)
        places.append(at - found.first[text])
    if not codes:
        return
    code, owner, place = np.concatenate(codes), np.concatenate(owners), np.concatenate(places)
    order = np.lexsort((code, bucket[owner]))
    of_bucket, of_code = bucket[owner][order], code[order]
    new = np.ones(len(order), dtype=bool)
    new[1:] = (of_bucket[1:] != of_bucket[:-1]) | (of_code[1:] != of_code[:-1])
    total = np.add.reduceat(n[owner][order], np.flatnonzero(new)) if len(order) else np.zeros(0)
    repeated = np.zeros(len(order), dtype=bool)
    repeated[order] = total[np.cumsum(new) - 1] > 1
    owner, place = owner[repeated], place[repeated]
    if len(owner):
        new = np.ones(len(owner), dtype=bool)
        new[1:] = (np.diff(owner) != 0) | (np.diff(place) != 1)
        last = np.append(np.flatnonzero(new)[1:] - 1, len(owner) - 1)
        yield pa.record_batch([run[owner[new]], place[new], place[last] + WINDOW], names=["run", "start", "end"])


def _own_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.column("_key").to_numpy()
        for row, found, _, run, first, _ in _common_runs(batch):
            text = found.text_of_word()[first]
            yield pa.record_batch([keys[row + text], run.view(np.int64), first - found.first[text]],
                                  names=["key", "run", "first"])


def _cut(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
    rows = []
    for row, data, offsets in W.slices(texts):
        found = W.words(data, offsets)
        for i in range(len(offsets) - 1):
            a, b = found.first[i], found.first[i + 1]
            begin, stop = found.starts[a:b], found.ends[a:b]
            change = np.zeros(b - a + 1, dtype=np.int64)
            if starts[row + i].is_valid:
                np.add.at(change, starts[row + i].values.to_numpy(), 1)
                np.add.at(change, ends[row + i].values.to_numpy(), -1)
            keep = np.cumsum(change)[:-1] == 0
            raw = data[offsets[i]:offsets[i + 1]].tobytes()
            joined = b" ".join(raw[x:y] for x, y in zip((begin[keep] - offsets[i]).tolist(),
                                                        (stop[keep] - offsets[i]).tolist()))
            left = raw
            if not keep.all():
                # A kept word keeps the white space after it.
                after = np.append(begin[1:], offsets[i + 1])
                left = b"".join(raw[x:y] for x, y in zip((begin[keep] - offsets[i]).tolist(),
                                                         (after[keep] - offsets[i]).tolist()))
            rows.append((len(keep), int((~keep).sum()), joined.decode(), left.decode() if texts[row + i].is_valid else None))
    columns = list(zip(*rows)) or [[]] * 4
    return pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.string(), pa.string()))],
        ["n_words", "n_removed", "joined", "text"])


def without_repeats(documents: DataFrame) -> DataFrame:
    """``documents`` with a column ``cut``: n_words, n_removed, joined (the kept words with one
    space between) and text (what is left, its white space unchanged)."""
    minimisers = documents.select(_row_key().alias("key"), "text") \
        .mapInArrow(_minimisers, "key bigint, bucket bigint, n bigint")
    common = minimisers.groupBy("bucket").agg(F.sum("n").alias("n")).where("n > 1").select("bucket")
    buckets = minimisers.select("key", "bucket").join(common, "bucket") \
        .groupBy(F.col("key").alias("_key")).agg(F.collect_set("bucket").alias("_buckets"))
    # Both joins read the same columns of the documents, so Spark shuffles those once.
    keyed = documents.withColumn("_key", _row_key())
    suspected = keyed.join(buckets, "_key")
    repeats = suspected.mapInArrow(_strings, "bucket bigint, run bigint, text string, n bigint") \
        .repartition("bucket").sortWithinPartitions("bucket") \
        .mapInArrow(_repeats, "run bigint, start bigint, end bigint").distinct()
    own = suspected.mapInArrow(_own_runs, "key bigint, run bigint, first bigint")
    ranges = own.join(repeats, "run").groupBy(F.col("key").alias("_key")).agg(
        F.collect_set(F.struct((F.col("first") + F.col("start")).alias("start"),
                               (F.col("first") + F.col("end")).alias("end"))).alias("_ranges"))
    joined = keyed.join(ranges, "_key", "left")
    cut = F.arrow_udf(_cut, "n_words bigint, n_removed bigint, joined string, text string")
    return joined.withColumn("cut", cut(F.col("text"), F.col("_ranges.start"), F.col("_ranges.end"))) \
        .drop("_key", "_ranges")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated passages of 35 words and more removed from every document.

    One row per document: doc_id, n_words, n_removed, kept_sha256 (kept words joined by a space).
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(documents).select(
        "doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.joined").cast("binary"), 256).alias("kept_sha256"))
