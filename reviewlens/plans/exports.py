"""Exports and extracts as folders of JSON lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.schemas import BUSINESS
from reviewlens.sources.json_io import json_roundtrip, json_scan, json_sink

# Columns kept in the business extract.
EXTRACT_BUSINESS_COLUMNS = [
    "business_id", "name", "address", "latitude", "longitude", "stars", "is_open",
]


def state_reviews(business: DataFrame, review: DataFrame, state: str = "AZ") -> DataFrame:
    """One row per pair of a business record in ``state`` and a review of it: the business
    columns, then ``review_id``, ``user_id``, ``text`` and ``review_stars``.

    The review's ``stars`` is renamed before the join so that no column name repeats. The
    state filter reaches the business scan; the listings of one state are far smaller than
    the reviews, so adaptive execution can broadcast them once it has measured them, and a
    business with a large share of the reviews is split by the skew-join handling otherwise.
    """
    listings = business.where(F.col("state") == state)
    reviews = review.select(
        "business_id", "review_id", "user_id", "text", F.col("stars").alias("review_stars")
    )
    return listings.join(reviews, "business_id").select(
        *BUSINESS.fieldNames(), "review_id", "user_id", "text", "review_stars"
    )


def export_state_reviews(
    business: DataFrame, review: DataFrame, path: str, state: str = "AZ", mode: str = "error"
) -> DataFrame:
    """Write ``state_reviews`` as JSON lines to ``path`` (an existing folder is an error
    unless ``mode`` is 'overwrite') and return the rows read back from it."""
    joined = state_reviews(business, review, state)
    return json_roundtrip(joined, path, mode)


def export_business_names(business: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Write every ``(business_id, name)`` as JSON lines and read the whole folder back, for
    joins that should start from the saved names."""
    return json_roundtrip(business.select("business_id", "name"), path, mode)


def shrink_datasets(
    review: DataFrame,
    users: DataFrame,
    business: DataFrame,
    path: str,
    n: int = 200,
    mode: str = "error",
) -> DataFrame:
    """Write ``n`` rows of each table as JSON lines under ``path``: ``review`` and ``users``
    with all columns, ``business`` with seven. Each extract is cut on its own, so keys need
    not match across them. Returns ``(dataset, rows)`` counted from the written folders."""
    extracts = {
        "review": review.limit(n),
        "users": users.limit(n),
        "business": business.select(*EXTRACT_BUSINESS_COLUMNS).limit(n),
    }
    counts = []
    for name, df in extracts.items():
        json_sink(df, f"{path}/{name}", mode=mode)
        back = json_scan(df.sparkSession, f"{path}/{name}", df.schema)
        counts.append(back.select(F.lit(name).alias("dataset"), F.count("*").alias("rows")))
    out = counts[0]
    for more in counts[1:]:
        out = out.unionByName(more)
    return out
