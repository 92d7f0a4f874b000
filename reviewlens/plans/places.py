"""Places that are listed under several business ids."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.components import smallest_connected
from reviewlens.operators.near_texts import near_texts
from reviewlens.plans.nearby import EARTH_RADIUS_KM, distance_km, grid_cell, located

# Names may differ by one edit for each so many characters.
CHARACTERS_PER_EDIT = 8


def name_letters(name: Column | str) -> Column:
    """Letters, combining marks and decimal digits of a name, in lower case."""
    return F.lower(F.regexp_replace(name, r"[^\p{L}\p{M}\p{Nd}]+", ""))


def like_names(names: DataFrame) -> DataFrame:
    """``(name, like)`` for all pairs of the distinct ``names`` that are alike, each with itself
    too."""
    near = near_texts(names.select(F.col("name").alias("wanted")), names.select(F.col("name").alias("text")), CHARACTERS_PER_EDIT)
    near = near.where(F.char_length("wanted") <= F.char_length("text")).select("wanted", "text")
    return near.union(near.select("text", "wanted")).distinct().toDF("name", "like")


def same_places(business: DataFrame, max_metres: float = 200) -> DataFrame:
    """Links ``(a, b)`` between business ids with records at most ``max_metres`` apart and like
    names; together they connect all ids of a place.

    Records with the same name and position are linked to the first of them, so that they are
    compared with others only once. Names are compared first, each distinct one once; then records
    meet those with a like name in their own cell of a grid and the cells around it.
    """
    records = located(business).select("business_id", name_letters("name").alias("name"), "latitude", "longitude")
    spot = ["name", "latitude", "longitude"]
    records = records.where(F.col("name") != "").distinct()
    spots = records.groupBy(*spot).agg(F.min("business_id").alias("id"))
    repeated = records.join(spots, spot).select(F.col("business_id").alias("a"), F.col("id").alias("b"))
    level = max(0, math.floor(math.log2(2 * EARTH_RADIUS_KM * 1000 / max_metres)))
    in_cells = spots.select("*", *grid_cell(F.lit(level)))
    asking = in_cells.join(like_names(records.select("name").distinct()), "name").drop("name")
    for axis in "xyz":
        asking = asking.withColumn(axis, F.explode(F.array(*[F.col(axis) + step for step in (-1, 0, 1)])))
    others = in_cells.select(
        F.col("name").alias("like"), *"xyz", F.col("id").alias("other"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    metres = 1000 * distance_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    met = asking.join(others, ["like", *"xyz"]).where((F.col("id") < F.col("other")) & (metres <= max_metres))
    return met.select(F.col("id").alias("a"), F.col("other").alias("b")).union(repeated)


def merge_listings(business: DataFrame, ratings: DataFrame, max_metres: float = 200) -> DataFrame:
    """``(business_id, place_id, ids, reviews, mean_stars)``: every business id with the smallest
    id of its place, how many ids the place has, and the number and mean of all their ``ratings``.

    Two ids are one place if a record of each lie at most ``max_metres`` apart and have like names,
    or if others link them so. Records without a position or without a letter or digit in the name
    link nothing.
    """
    first = smallest_connected(same_places(business, max_metres)).toDF("business_id", "first")
    ids = business.select("business_id").distinct().join(first, "business_id", "left").select(
        "business_id", F.coalesce("first", "business_id").alias("place_id")
    )
    rated = ratings.groupBy("business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("s"))
    places = ids.join(rated, "business_id", "left").groupBy("place_id").agg(
        F.count("*").alias("ids"), F.coalesce(F.sum("n"), F.lit(0)).alias("reviews"), F.sum("s").alias("s")
    )
    return ids.join(places, "place_id").select(
        "business_id", "place_id", "ids", "reviews", F.when(F.col("reviews") > 0, F.col("s") / F.col("reviews")).alias("mean_stars")
    )
