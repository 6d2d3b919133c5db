"""Merkle manifest of a dataset: one root digest for all rows, and for each row a proof that it belongs to it.

Rows are leaves.  Within a group (say, a language) up to eight neighbours have one parent, whose digest is that
of their digests, until one node is left; the groups' top nodes are joined in the same way to the root.

Proofs come from pointer jumping.  Every node holds the digests of its siblings and a pointer to its parent.
Joining the nodes with themselves appends the segment of the node pointed at and takes over its pointer, which
doubles the distance each time: ten levels take four joins, and no path is walked node by node.

Positions in a group come from a range-partitioned scan, so one group may hold most rows.  Null groups are a group of
their own and come first; rows with equal keys stand in the order of their digests, null keys last.  An empty table has no root
and no rows.
"""

from __future__ import annotations

from functools import reduce
from math import ceil, log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paidtrail.llm.storage import stored
from paidtrail.operators.sequence import ordered_scan

FANOUT = 8
#: Name of the tree that joins the groups; theirs are empty or begin with "=".
_TOP = "*"


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields, each as ``-`` if null, else its number of bytes, a colon and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def proof_digest(proof: Column) -> Column:
    """SHA-256 over all digests of a proof, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(proof, lambda s: F.lower(F.hex(F.concat(s["left"], s["right"])))), ""), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that a leaf's digest leads to with the siblings in ``proof``."""
    return F.aggregate(proof, digest, lambda below, s: F.sha2(
        F.concat(F.lower(F.hex(s["left"])), below, F.lower(F.hex(s["right"]))), 256))


def _families(nodes: DataFrame, height: int) -> tuple[DataFrame, DataFrame]:
    """Join up to eight neighbours under a parent: the parents, and the nodes with parent and siblings."""
    runs = stored(nodes.groupBy("tree", F.shiftright("at", 3).alias("parent_at")).agg(
        F.first("n").alias("n"), F.collect_list(F.struct("at", "digest", "node")).alias("run"))
        .withColumn("run", F.array_sort("run", lambda a, b: (a["at"] - b["at"]).cast("int"))))
    up = F.struct("tree", F.lit(height).alias("height"), F.col("parent_at").alias("at"))
    digests = F.col("run")["digest"]

    def side(start: Column | int, length: Column | int) -> Column:
        return F.unhex(F.array_join(F.slice(digests, start, length), ""))

    parents = runs.select("tree", F.col("parent_at").alias("at"), F.ceil(F.col("n") / FANOUT).alias("n"),
                          F.sha2(F.array_join(digests, ""), 256).alias("digest"), up.alias("node"))
    linked = runs.select(up.alias("up"), F.explode(F.transform("run", lambda x, i: F.struct(
        x["node"].alias("node"), side(1, i).alias("left"), side(i + 2, FANOUT).alias("right")))).alias("x")) \
        .select("x.node", "up", F.array(F.struct("x.left", "x.right")).alias("proof"))
    return parents, linked


def _grown(nodes: DataFrame, widest: int, height: int) -> tuple[DataFrame, list[DataFrame]]:
    """Grow trees of at most ``widest`` nodes to their tops: the tops, and the linked nodes of each level."""
    tops, levels = [nodes.where("n = 1")], []
    while widest > 1:
        height += 1
        nodes, linked = _families(nodes.where("n > 1"), height)
        tops.append(nodes.where("n = 1"))
        levels.append(linked)
        widest = ceil(widest / FANOUT)
    return reduce(DataFrame.unionAll, tops), levels


def with_proofs(leaves: DataFrame, group: str, key: str, digest: str) -> DataFrame:
    """Add subroot, root and proof to rows whose digests are in column ``digest``.

    Leaves of a ``group`` are ordered by ``key``.  ``proof`` has the siblings on each level, left and right
    of the path, from the leaf to the root.  Columns that already have one of these three names are replaced.
    """
    kept = [c for c in leaves.columns if c not in ("subroot", "root", "proof")]
    named = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))
    placed = stored(ordered_scan(
        leaves.select(F.struct(*kept).alias("node"), named.alias("tree"), F.col(key).alias("key"), F.col(digest).alias("digest")),
        ["tree"], ["key", "digest"], row_number="at").select("node", "tree", "digest", (F.col("at") - 1).alias("at")))
    sizes = stored(placed.groupBy("tree").agg(F.count("*").alias("n")))
    widest, n_groups = sizes.agg(F.coalesce(F.max("n"), F.lit(0)), F.count("*")).first()
    placed = placed.join(sizes, "tree")

    # A group of one row has its leaf for a top, which the rows then point at themselves.
    own = F.struct("tree", F.lit(0).alias("height"), "at")
    no_siblings = F.array().cast("array<struct<left:binary,right:binary>>")
    lone = placed.where("n = 1")
    parents, rows = _families(placed.where("n > 1"), 1)
    rows = rows.unionAll(lone.select("node", own.alias("up"), no_siblings.alias("proof")))
    first = parents.unionAll(lone.select("tree", "at", "n", "digest", own.alias("node")))
    subroots, levels = _grown(first, ceil(widest / FANOUT), 1)

    subroots = stored(subroots.select("tree", "digest", "node"))
    top = ordered_scan(subroots.withColumn("all", F.lit(_TOP)), ["all"], ["tree"], row_number="at").select(
        F.col("all").alias("tree"), (F.col("at") - 1).alias("at"), F.lit(n_groups).cast("bigint").alias("n"), "digest", "node")
    roots, top_levels = _grown(top, n_groups, 0)
    root = roots.select("digest").first()

    links = reduce(DataFrame.unionAll, [*levels, *top_levels]) if levels or top_levels else None
    steps = 1 + len(levels) + len(top_levels)
    for doubling in range(ceil(log2(steps)) if links else 0):
        links = stored(links)
        ahead = links.select(F.col("node").alias("up"), F.col("up").alias("next"), F.col("proof").alias("more"))
        rows, links = (side.join(ahead, "up", "left").select(
            "node", F.col("next").alias("up"), F.concat("proof", F.coalesce("more", no_siblings)).alias("proof"))
            for side in (rows, links))
        rows = stored(rows)
    named_rows = rows.select("node.*", "proof", F.coalesce(F.concat(F.lit("="), F.col(f"node.{group}").cast("string")), F.lit("")).alias("_tree"))
    return named_rows.join(subroots.select(F.col("tree").alias("_tree"), F.col("digest").alias("subroot")), "_tree") \
        .select(*kept, "subroot", F.lit(root and root[0]).alias("root"), "proof")
