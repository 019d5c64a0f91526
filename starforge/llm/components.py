"""Connected components of a graph given as pairs, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (``a``, ``b``) its component: (``node``, ``root``), root = smallest node.

    Each round takes the smallest label among a node's neighbours, then the
    label of that label, so chains shrink by half a round. Only the number of
    changed labels reaches the driver. No links: an empty result. Repeated
    pairs and pairs of a node with itself change nothing.
    """
    both = checkpointed(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).distinct())
    labels = checkpointed(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")))
    while True:
        seen = labels.select(F.col("node").alias("b"), F.col("root").alias("near"))
        nearest = both.join(seen, "b").groupBy(F.col("a").alias("node")).agg(F.min("near").alias("near"))
        stepped = labels.join(nearest, "node").select(
            "node", F.col("root").alias("old"), F.least("root", "near").alias("root"))
        jump = labels.select(F.col("node").alias("root"), F.col("root").alias("beyond"))
        new = checkpointed(stepped.join(jump, "root").select(
            "node", F.least("root", "beyond").alias("root"), (F.least("root", "beyond") != F.col("old")).alias("moved")))
        labels = new.select("node", "root")
        if new.filter("moved").isEmpty():
            return labels
