"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paidtrail.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node in ``links`` (columns a and b); the component is its smallest node.

    Every round takes the smallest label among a node's neighbours and then that label's own
    label, which halves long chains.  Labels stay in tables of the shared folder.
    """
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).distinct())
    labels = stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("label")).withColumnRenamed("a", "node"))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "label", F.least("label", "near").alias("low"))
        jump = labels.select(F.col("node").alias("low"), F.col("label").alias("far"))
        after = stored(lower.join(jump, "low").select("node", F.least("low", "far").alias("label"),
                                                      (F.least("low", "far") < F.col("label")).alias("changed")))
        labels = after.select("node", "label")
        if after.where("changed").isEmpty():
            return labels.withColumnRenamed("label", "component")
