"""Connected components of a graph held in a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.llm.storage import checkpointed


def component_labels(links: DataFrame) -> DataFrame:
    """``links`` (``a``, ``b``) to one row (``node``, ``label``) for each node that has a link;
    nodes have equal labels exactly if a path joins them. The label is the smallest node.

    In each round every node merges into its smallest neighbour, so at least the nodes that are
    not smallest around them disappear; with node numbers in no particular order (hashes, for
    instance) a few rounds leave one node for each component. No task needs all the links of a
    node together, and each round starts from a checkpoint.
    """
    ends = links.where(F.col("a") != F.col("b"))
    ends = checkpointed(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    labels = None
    while labels is None or not ends.isEmpty():
        both = ends.union(ends.select("b", "a"))
        merged = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("into"))
        merged = checkpointed(merged.select("node", F.least("node", "into").alias("into")))
        if labels is None:
            labels = merged.withColumnRenamed("into", "label")
        else:
            labels = checkpointed(
                labels.join(merged.withColumnRenamed("node", "label"), "label", "left").select(
                    labels["node"], F.coalesce("into", "label").alias("label")
                )
            )
        a = merged.select(F.col("node").alias("a"), F.col("into").alias("into_a"))
        b = merged.select(F.col("node").alias("b"), F.col("into").alias("into_b"))
        moved = ends.join(a, "a").join(b, "b").where(F.col("into_a") != F.col("into_b"))
        ends = checkpointed(
            moved.select(
                F.least("into_a", "into_b").alias("a"), F.greatest("into_a", "into_b").alias("b")
            ).distinct()
        )
    return labels
