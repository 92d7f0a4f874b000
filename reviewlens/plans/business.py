"""Queries over business listings: counts per place, category and price, and the search.

All counts are taken over records as they come: a listing crawled twice counts twice, and
text is compared exactly (case and white space matter), with null as its own group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import contains_text, split_tags
from reviewlens.operators.ranking import top_k

SEARCH_GROUP = ["categories", "name", "stars", "hours"]


def businesses_per_state(business: DataFrame) -> DataFrame:
    """``(state, count)``, smallest count first, then state with null first."""
    return (
        business.groupBy("state")
        .count()
        .orderBy(F.col("count").asc(), F.col("state").asc_nulls_first())
    )


def top_states(business: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` states with most records: ``(rank, state, count)``; ties by state, null last."""
    counts = business.groupBy("state").count()
    ranked = top_k(counts, [F.col("count").desc(), F.col("state").asc_nulls_last()], k)
    return ranked.select("rank", "state", "count")


def businesses_per_city(business: DataFrame, state: str = "GA") -> DataFrame:
    """``(city, count)`` among records of one state; the city text is compared exactly."""
    return business.where(F.col("state") == state).groupBy("city").count()


def search_businesses(
    business: DataFrame,
    category: str,
    state: str = "NV",
    city: str = "North Las Vegas",
    min_stars: float = 4,
) -> DataFrame:
    """Records of one place rated at least ``min_stars`` whose categories contain ``category``
    literally and case-sensitively, grouped by (categories, name, stars, hours) with a count.

    Closed businesses are included. A null hours struct and a struct of nulls are different
    groups. The filters are simple comparisons, so they reach the Parquet scan.
    """
    hits = business.where(
        (F.col("state") == state)
        & (F.col("city") == city)
        & (F.col("stars") >= min_stars)
        & contains_text("categories", category)
    )
    return hits.groupBy(*SEARCH_GROUP).count()


def search_order():
    """Best groups first: stars, then count, descending; then name, categories and hours
    ascending by code point, hours compared field by field with nulls first."""
    return [
        F.col("stars").desc(),
        F.col("count").desc(),
        F.col("name").asc_nulls_first(),
        F.col("categories").asc_nulls_first(),
        F.col("hours").asc_nulls_first(),
    ]


def top_business_names(
    business: DataFrame,
    category: str = "Mexican",
    k: int = 3,
    state: str = "NV",
    city: str = "North Las Vegas",
    min_stars: float = 4,
) -> DataFrame:
    """Names of the ``k`` best groups of a search: ``(rank, name, stars)``.

    A name can appear twice when two groups share it; fewer groups give fewer rows.
    """
    groups = search_businesses(business, category, state, city, min_stars)
    return top_k(groups, search_order(), k).select("rank", "name", "stars")


def business_star_counts(business: DataFrame) -> DataFrame:
    """``(business_id, stars, count)``; a count above one reveals a repeated record."""
    return business.groupBy("business_id", "stars").count()


def businesses_by_state_desc(business: DataFrame) -> DataFrame:
    """Every record, state descending with nulls last.

    The id and name follow as tie-breakers so that range partitioning can split a state that
    holds many records over several tasks instead of sorting it in one.
    """
    return business.orderBy(
        F.col("state").desc_nulls_last(),
        F.col("business_id").asc_nulls_last(),
        F.col("name").asc_nulls_last(),
    )


def category_counts(business: DataFrame) -> DataFrame:
    """``(categories, count)`` over the whole categories string, not split into tags."""
    return business.groupBy("categories").count()


def category_counts_matching(business: DataFrame, text: str = "Auto") -> DataFrame:
    """``category_counts`` for strings that contain ``text`` literally and case-sensitively."""
    return business.where(contains_text("categories", text)).groupBy("categories").count()


def price_range_counts(business: DataFrame) -> DataFrame:
    """``(RestaurantsPriceRange2, count)``; null and the text 'None' are separate groups."""
    price = F.col("attributes.RestaurantsPriceRange2").alias("RestaurantsPriceRange2")
    return business.select(price).groupBy("RestaurantsPriceRange2").count()


def unpriced_category_counts(business: DataFrame) -> DataFrame:
    """``(categories, count)`` among records whose price level is the text 'None'."""
    return (
        business.where(F.col("attributes.RestaurantsPriceRange2") == "None")
        .groupBy("categories")
        .count()
    )


def business_tags(business: DataFrame) -> DataFrame:
    """One row per record and distinct tag: the categories split on commas, stripped of
    white space, empty tags dropped, case kept. Null categories give no rows."""
    return business.withColumn("tag", F.explode(F.array_distinct(split_tags("categories"))))


def category_tag_counts(business: DataFrame) -> DataFrame:
    """``(tag, businesses)``: distinct business ids carrying each tag.

    De-duplicating (tag, business_id) first spreads a tag that most businesses carry over
    many tasks; the final count then has one small row per tag and task.
    """
    pairs = business_tags(business.select("business_id", "categories")).select(
        "tag", "business_id"
    )
    return (
        pairs.where(F.col("business_id").isNotNull())
        .distinct()
        .groupBy("tag")
        .agg(F.count("*").alias("businesses"))
    )


def city_category_leaders(business: DataFrame, k: int = 3, min_stars: float = 4) -> DataFrame:
    """For every (city, tag), the ``k`` best (name, stars) groups: ``(city, tag, rank, name,
    stars, count)``, ordered by stars and count descending, then name.

    A lookup table for answering any search by tag without scanning the listings.
    """
    rated = business.where(
        (F.col("stars") >= min_stars) & F.col("city").isNotNull() & F.col("categories").isNotNull()
    ).select("city", "name", "stars", "categories")
    groups = business_tags(rated).groupBy("city", "tag", "name", "stars").count()
    order = [F.col("stars").desc(), F.col("count").desc(), F.col("name").asc_nulls_first()]
    ranked = top_k(groups, order, k, partition_by=["city", "tag"])
    return ranked.select("city", "tag", "rank", "name", "stars", "count")


def repeated_business_records(business: DataFrame) -> DataFrame:
    """Ids with two or more records: ``(business_id, records, variants)``, where variants
    counts distinct records (every column, nested fields included, null equal to null)."""
    distinct_records = business.groupBy(*business.columns).count()
    return (
        distinct_records.groupBy("business_id")
        .agg(F.sum("count").alias("records"), F.count("*").alias("variants"))
        .where(F.col("records") >= 2)
    )


def business_name(business: DataFrame, business_id: str) -> DataFrame:
    """``(business_id, name)`` of every record with exactly that id."""
    return business.where(F.col("business_id") == business_id).select("business_id", "name")


def listed_names(business: DataFrame) -> DataFrame:
    """``(business_id, name)``: one row per listed id with its smallest non-null name."""
    return (
        business.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.min("name").alias("name"))
    )
