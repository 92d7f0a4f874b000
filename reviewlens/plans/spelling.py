"""Answering searches whose city or category is misspelt or in another case."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.text import contains_text, split_tags, strip_ws
from reviewlens.operators.joins import splittable_join
from reviewlens.operators.near_texts import near_texts
from reviewlens.plans.dialog import pieces_of, ranked_names, rated_groups, with_first_piece

# A text may have one edit for each so many characters.
CHARACTERS_PER_EDIT = 4


def folded(text: Column | str) -> Column:
    """A text as it is compared: without outer white space, in lower case."""
    return F.lower(strip_ws(text))


def nearest_texts(wanted: DataFrame, texts: DataFrame) -> DataFrame:
    """``(wanted, nearest)``: for each distinct ``wanted`` text the one of ``texts`` (``text``)
    that the fewest edits lead to, ties by code point. Without a near text there is no row."""
    best = F.min(F.struct("edits", "text"))["text"]
    return near_texts(wanted, texts, CHARACTERS_PER_EDIT).groupBy("wanted").agg(best.alias("nearest"))


def _known_categories(business: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(wanted, known)``: each wanted category that some categories string contains as it is,
    else the nearest tag or word of a tag."""
    strings = business.select(folded("categories").alias("categories")).where("categories IS NOT NULL").distinct()
    pieces = strings.select("categories", F.explode(pieces_of("categories")).alias("piece"))
    asked = with_first_piece(wanted.withColumnRenamed("wanted", "category"))
    held = asked.join(pieces, "piece").where(contains_text("categories", F.col("category")))
    held = held.select(F.col("category").alias("wanted")).distinct()
    tags = strings.select(F.explode(split_tags("categories")).alias("tag")).distinct()
    words = F.regexp_extract_all("tag", F.lit(r"[\p{L}\p{M}]+"), F.lit(0))
    texts = tags.select(F.explode(F.concat(F.array("tag"), words)).alias("text"))
    others = nearest_texts(wanted.join(held, "wanted", "left_anti"), texts).withColumnRenamed("nearest", "known")
    return held.withColumn("known", F.col("wanted")).unionByName(others)


def answer_misspelt_requests(
    requests: DataFrame, business: DataFrame, k: int = 3, min_stars: float = 4
) -> DataFrame:
    """Answer every well-formed search request by the nearest known city and category:
    ``(turn_id, item_pos, category, city, found_category, found_city, names)``.

    Texts are compared folded. A category counts as known if the categories of any business
    contain it. ``names`` has the ``k`` best groups of the found city whose categories contain
    the found category; it is empty if none does, or if no near text was found.
    """
    asked = requests.where(~F.col("malformed")).select("turn_id", "item_pos", "category", "city")
    pairs = asked.select("category", "city").distinct()
    pairs = pairs.withColumn("wanted_category", folded("category")).withColumn("wanted_city", folded("city"))
    cities = business.select(folded("city").alias("text")).where("text IS NOT NULL")
    near_city = nearest_texts(pairs.select(F.col("wanted_city").alias("wanted")), cities)
    known = _known_categories(business, pairs.select(F.col("wanted_category").alias("wanted")).distinct())
    pairs = pairs.join(near_city.toDF("wanted_city", "found_city"), "wanted_city", "left").join(
        known.toDF("wanted_category", "found_category"), "wanted_category", "left"
    )
    groups = rated_groups(business.withColumn("city", folded("city")), k, min_stars)
    strings = groups.select("city", "categories", folded("categories").alias("text")).distinct()
    pieces = strings.select("city", "categories", "text", F.explode(pieces_of("text")).alias("piece"))
    wanted = pairs.select(F.col("found_city").alias("city"), F.col("found_category").alias("category")).dropna().distinct()
    names = ranked_names(groups, pieces, with_first_piece(wanted), k, contains_text("text", F.col("category")))
    found = pairs.join(names.toDF("found_city", "found_category", "names"), ["found_city", "found_category"], "left")
    found = found.select("category", "city", "found_category", "found_city", F.coalesce("names", F.array().cast("array<string>")).alias("names"))
    return splittable_join(asked, found, ["category", "city"], "left").select(
        "turn_id", "item_pos", "category", "city", "found_category", "found_city", "names"
    )
