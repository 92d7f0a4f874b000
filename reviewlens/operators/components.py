"""Groups of rows that links connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.session import shared_dir


def _to_smallest(links: DataFrame, above: bool) -> DataFrame:
    """Each node's neighbours linked to the smallest of them and itself: those ``above`` the node,
    or, with the node itself, those below it."""
    if above:
        links = links.union(links.select("b", "a"))
    smallest = links.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    met = links.join(smallest, "a")
    linked = met.where(F.col("b") > F.col("a")) if above else met
    ends = linked.select(F.col("b").alias("a"), F.col("m").alias("b"))
    ends = ends if above else ends.union(smallest.select("a", F.col("m").alias("b")))
    return ends.where(F.col("a") != F.col("b")).distinct()


def smallest_connected(links: DataFrame) -> DataFrame:
    """``(a, b)`` for every node of ``links`` (``a``, ``b``) but the smallest of its group: ``b``
    is the smallest node that any chain of links leads to.

    Links are moved to smaller and smaller nodes until each group is a star around its smallest,
    which takes few rounds also for long chains. Each round starts from a checkpoint.
    """
    shared_dir(links.sparkSession)
    ends = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    ends = ends.where(F.col("a") != F.col("b")).distinct().checkpoint()
    mark, last = None, ()
    while mark != last:
        last = mark
        ends = _to_smallest(_to_smallest(ends, above=True), above=False).checkpoint()
        mark = tuple(ends.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    return ends
