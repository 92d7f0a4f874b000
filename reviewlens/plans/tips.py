"""Queries over tips: the most tipped businesses and their most complimented tips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import top_k
from reviewlens.plans.business import listed_names
from reviewlens.plans.reviews import valid_date


def tip_order():
    """Most compliments first, then text by code point with null last."""
    return [F.col("compliment_count").desc(), F.col("text").asc_nulls_last()]


def tip_counts(tip: DataFrame) -> DataFrame:
    """``(business_id, count)``: tip rows per business id, repeated rows included."""
    return tip.groupBy("business_id").count()


def most_tipped_businesses(tip: DataFrame, above: int = 1) -> DataFrame:
    """Business ids with more than ``above`` tips, most tipped first, then by id."""
    return (
        tip_counts(tip)
        .where(F.col("count") > above)
        .orderBy(F.col("count").desc(), F.col("business_id").asc_nulls_last())
    )


def most_tipped_id(tip: DataFrame) -> DataFrame:
    """One-row table holding the business id with most tip rows (ties: smallest id)."""
    order = [F.col("count").desc(), F.col("business_id").asc()]
    counts = tip_counts(tip.where(F.col("business_id").isNotNull()))
    return counts.orderBy(*order).limit(1).select("business_id")


def business_name_of(business: DataFrame, ids: DataFrame) -> DataFrame:
    """``(business_id, name)`` of every record whose id is in the table ``ids``."""
    return business.join(ids, "business_id", "left_semi").select("business_id", "name")


def compliment_histogram(tip: DataFrame) -> DataFrame:
    """``(compliment_count, count)`` over tips with at least one compliment."""
    return tip.where(F.col("compliment_count") > 0).groupBy("compliment_count").count()


def complimented_tips(tip: DataFrame, ids: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most complimented tips of the business in the one-row table ``ids``:
    ``(rank, text, compliment_count)``; ties by text with null last."""
    tips = tip.where(F.col("compliment_count") > 0).join(ids, "business_id", "left_semi")
    return top_k(tips, tip_order(), k).select("rank", "text", "compliment_count")


def top_complimented_tips_per_business(tip: DataFrame, k: int = 3) -> DataFrame:
    """For every business, its ``k`` most complimented tips: ``(business_id, rank, text,
    compliment_count)``. Each task keeps a partial top-k per business before the shuffle."""
    tips = tip.where(F.col("compliment_count") > 0)
    ranked = top_k(tips, tip_order(), k, partition_by=["business_id"])
    return ranked.select("business_id", "rank", "text", "compliment_count")


def most_tipped_named(business: DataFrame, tip: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most tipped businesses: ``(rank, business_id, name, tips, complimented)``.

    Tips are counted per id first (partial aggregation absorbs a heavily tipped business),
    the top ``k`` are taken, and only then are names looked up for those ``k`` ids.
    """
    counts = tip.groupBy("business_id").agg(
        F.count("*").alias("tips"),
        F.count(F.when(F.col("compliment_count") > 0, True)).alias("complimented"),
    )
    order = [F.col("tips").desc(), F.col("business_id").asc_nulls_last()]
    best = top_k(counts, order, k)
    names = listed_names(business.join(best.select("business_id"), "business_id", "left_semi"))
    return best.join(names, "business_id", "left").select(
        "rank", "business_id", "name", "tips", "complimented"
    )


def orphan_tips(tip: DataFrame, business: DataFrame) -> DataFrame:
    """Tipped ids that match no business record: ``(business_id, tips)``.

    Tips are counted per id before the anti join, so the join sees one row per id.
    """
    counts = tip.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count("*").alias("tips")
    )
    listed = business.select("business_id").where(F.col("business_id").isNotNull())
    return counts.join(listed, "business_id", "left_anti")


def tip_activity_by_business(business: DataFrame, tip: DataFrame) -> DataFrame:
    """Per listed business id: ``(business_id, tips, complimented, tippers)``, the tip rows,
    those with at least one compliment, and distinct non-null tippers. Tips are aggregated
    per business before the join with the listings."""
    per = tip.groupBy("business_id").agg(
        F.count("*").alias("tips"),
        F.count(F.when(F.col("compliment_count") > 0, True)).alias("complimented"),
        F.count_distinct("user_id").alias("tippers"),
    )
    listed = business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    joined = listed.join(per, "business_id", "left")
    return joined.select(
        "business_id",
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("tips", "complimented", "tippers")],
    )


def tip_date_quality(tip: DataFrame) -> DataFrame:
    """Date problems per business in the raw tip feed, rows counted as delivered:
    ``(business_id, rows, missing_date, bad_date, earliest, latest)``, as for reviews."""
    date = F.col("date")
    missing = date.isNull() | (date == "")
    valid = valid_date("date")
    return tip.groupBy("business_id").agg(
        F.count("*").alias("rows"),
        F.count(F.when(missing, True)).alias("missing_date"),
        F.count(F.when(~missing & valid.isNull(), True)).alias("bad_date"),
        F.min(valid).alias("earliest"),
        F.max(valid).alias("latest"),
    )
