"""Ordered top-k, globally or per group, with an explicit ``rank`` column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(
    df: DataFrame,
    order: Sequence[Column],
    k: int,
    partition_by: Sequence[str | Column] | None = None,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows by ``order`` (a total order should be given), numbered from 1.

    Globally, ``orderBy().limit()`` runs as a distributed top-k: each task keeps its own best
    ``k`` and only those meet in one task, so the final numbering sees at most ``k`` rows per
    input partition. Per group, ``row_number() <= k`` lets Spark keep a partial top-k in each
    task before the shuffle, so a hot group never ships all of its rows.
    """
    if partition_by:
        w = Window.partitionBy(*partition_by).orderBy(*order)
        return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)))
