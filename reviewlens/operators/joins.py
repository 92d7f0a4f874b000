"""Joins whose skewed partitions adaptive execution can split."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def splittable_join(
    big: DataFrame, small: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """``big.join(small, keys, how)`` for a side that was grouped by ``keys`` just before.

    Spark reuses the partitions of such a grouping, and then adaptive execution cannot split a
    partition in which one key of ``big`` holds most rows. A hash of the keys as one more join
    key makes both sides shuffle for the join itself, which it can split.
    """
    keys = list(keys)
    mark = F.xxhash64(*keys)
    marked = big.withColumn("_key_hash", mark), small.withColumn("_key_hash", mark)
    return marked[0].join(marked[1], [*keys, "_key_hash"], how).drop("_key_hash")
