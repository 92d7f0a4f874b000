"""Keeping one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], extra: Sequence[Column] = ()
) -> DataFrame:
    """One row per ``keys``: the row that is smallest by ``order`` (ascending, nulls first).

    Runs as an aggregation with a partial step before the shuffle, so a key with many
    rows is reduced in every task first. ``extra`` adds aggregate columns computed over all
    rows of the key (for example a count of deliveries).
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)])
    best = F.min_by(F.struct(*others), ordering).alias("_row")
    out = df.groupBy(*keys).agg(best, *extra)
    extra_names = [c for c in out.columns if c not in (*keys, "_row")]
    return out.select(*keys, *[F.col("_row")[c].alias(c) for c in others], *extra_names)
