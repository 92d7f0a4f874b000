"""Queries over reviews, alone or with the listings they are about.

Reviews are the largest feed and one business may hold a large share of them, so joins with
listings aggregate reviews per business first wherever the result allows it: the join then
sees one row per business instead of one per review.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.profiling import describe_columns
from reviewlens.operators.joins import splittable_join
from reviewlens.operators.ranking import top_k
from reviewlens.plans.business import listed_names
from reviewlens.plans.ratings import rating_triples


def positive_review_flags(review: DataFrame, above: float = 3) -> DataFrame:
    """Every review row with ``Positive_Review = stars > above`` (null stars give null)."""
    return review.select(
        "review_id", "business_id", "stars", (F.col("stars") > above).alias("Positive_Review")
    )


def positive_reviews(review: DataFrame, above: float = 3) -> DataFrame:
    """``(business_id, text)`` of every review row rated above ``above``."""
    return review.where(F.col("stars") > above).select("business_id", "text")


def named_positive_reviews(review: DataFrame, business: DataFrame) -> DataFrame:
    """Positive reviews with the name of their business: ``(business_id, name, text)``; a
    business listed twice gives two rows per review."""
    names = business.select("business_id", "name")
    return positive_reviews(review).join(names, "business_id").select(
        "business_id", "name", "text"
    )


def high_review_counts(
    business: DataFrame,
    review: DataFrame,
    state: str = "NV",
    city: str = "North Las Vegas",
    min_stars: float = 4,
) -> DataFrame:
    """Reviews rated at least ``min_stars`` of the businesses of one place, counted per
    ``(name, review_stars)``; businesses sharing a name merge.

    Reviews are counted per (business, stars) before the join, and the count of a pair is
    the product of its business records and its review rows.
    """
    per_business = (
        review.where(F.col("stars") >= min_stars)
        .groupBy("business_id", F.col("stars").alias("review_stars"))
        .agg(F.count("*").alias("n"))
    )
    place = business.where((F.col("state") == state) & (F.col("city") == city)).select(
        "business_id", "name"
    )
    return (
        place.join(per_business, "business_id")
        .groupBy("name", "review_stars")
        .agg(F.sum("n").alias("count"))
    )


def review_stats_per_business(ratings: DataFrame) -> DataFrame:
    """``(business_id, reviews, stars_sum, positive)`` over rating triples."""
    return ratings.groupBy("business_id").agg(
        F.count("*").alias("reviews"),
        F.sum("stars").alias("stars_sum"),
        F.count(F.when(F.col("stars") > 3, True)).alias("positive"),
    )


def business_review_summary(business: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per listed business id: ``(business_id, reviews, mean_stars, positive_share)`` over
    its usable reviews; mean and share are null without reviews."""
    listed = business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
    stats = review_stats_per_business(ratings)
    joined = listed.join(stats, "business_id", "left")
    reviews = F.coalesce(F.col("reviews"), F.lit(0))
    return joined.select(
        "business_id",
        reviews.alias("reviews"),
        F.when(reviews > 0, F.col("stars_sum") / reviews).alias("mean_stars"),
        F.when(reviews > 0, F.col("positive") / reviews).alias("positive_share"),
    )


def state_review_stats(business: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per state: ``(state, businesses, reviews, mean_stars)``. Places are the distinct
    (business_id, state) pairs of the listings; a business listed in two states counts in
    both."""
    places = business.select("business_id", "state").distinct()
    stats = review_stats_per_business(ratings)
    joined = places.join(stats, "business_id", "left")
    reviews = F.coalesce(F.sum("reviews"), F.lit(0))
    return joined.groupBy("state").agg(
        F.count_distinct("business_id").alias("businesses"),
        reviews.alias("reviews"),
        F.when(reviews > 0, F.sum("stars_sum") / reviews).alias("mean_stars"),
    )


def most_reviewed_businesses(business: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` businesses with most usable reviews: ``(rank, business_id, name, reviews)``;
    names are looked up only for those ``k`` ids."""
    counts = ratings.groupBy("business_id").agg(F.count("*").alias("reviews"))
    best = top_k(counts, [F.col("reviews").desc(), F.col("business_id").asc()], k)
    names = listed_names(business.join(best.select("business_id"), "business_id", "left_semi"))
    return best.join(names, "business_id", "left").select("rank", "business_id", "name", "reviews")


def orphan_reviews(review: DataFrame, business: DataFrame, users: DataFrame) -> DataFrame:
    """Reviews whose business or user id is present but unknown: ``(review_id,
    missing_business, missing_user)``, one row per review id."""
    # Copies of a review carry the same ids, so rows are flagged as delivered and only the
    # orphans are de-duplicated.
    reviews = review.select("review_id", "user_id", "business_id")
    listed = (
        business.select("business_id").where(F.col("business_id").isNotNull()).distinct()
        .withColumn("_b", F.lit(True))
    )
    known = (
        users.select("user_id").where(F.col("user_id").isNotNull()).distinct()
        .withColumn("_u", F.lit(True))
    )
    # A business or user may hold a large share of the reviews.
    flagged = splittable_join(
        splittable_join(reviews, listed, ["business_id"], "left"), known, ["user_id"], "left"
    )
    missing_business = F.col("business_id").isNotNull() & F.col("_b").isNull()
    missing_user = F.col("user_id").isNotNull() & F.col("_u").isNull()
    return (
        flagged.where(missing_business | missing_user)
        .select(
            "review_id",
            missing_business.alias("missing_business"),
            missing_user.alias("missing_user"),
        )
        .distinct()
    )


def describe_ratings(review: DataFrame) -> DataFrame:
    """count, mean, stddev, min and max of user_id, business_id and stars, as text."""
    return describe_columns(review, numeric=["stars"], text=["user_id", "business_id"])


def approx_reviewers_per_business(review: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimated distinct reviewers per business id, from a HyperLogLog sketch per business with
    ``2**log_size`` registers at most (standard error about 1.6% for 12). A sketch of few ids
    stays small, and sketches merge across tasks, so a business with a large share of the
    reviews costs no more than any other."""
    sketch = F.hll_sketch_agg("user_id", F.lit(log_size))
    return (
        review.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(F.hll_sketch_estimate(sketch).alias("reviewers"))
    )


def star_quantiles_by_city(
    ratings: DataFrame, business: DataFrame, quantiles=(0.5, 0.9)
) -> DataFrame:
    """Median and 90th percentile of review ratings per (state, city): ``(state, city,
    reviews, p50, p90)``.

    Ratings take few distinct values, so the ratings are first reduced to a histogram per
    (business, stars); the histogram is joined to the places, summed per city, and each
    quantile is the smallest stars value whose cumulative count reaches q times the size.
    The result is exact, and no step holds more than one city's histogram.
    """
    hist = ratings.groupBy("business_id", "stars").agg(F.count("*").alias("n"))
    places = business.select("business_id", "state", "city").distinct()
    per_city = (
        hist.join(places, "business_id")
        .groupBy("state", "city", "stars")
        .agg(F.sum("n").alias("n"))
    )
    group = Window.partitionBy("state", "city")
    cumulative = group.orderBy("stars").rowsBetween(Window.unboundedPreceding, 0)
    ranked = per_city.withColumn("cum", F.sum("n").over(cumulative)).withColumn(
        "size", F.sum("n").over(group)
    )
    names = [f"p{int(round(q * 100))}" for q in quantiles]
    return ranked.groupBy("state", "city").agg(
        F.first("size").alias("reviews"),
        *[
            F.min(F.when(F.col("cum") >= q * F.col("size"), F.col("stars"))).alias(name)
            for q, name in zip(quantiles, names)
        ],
    )


# Layout of review and tip dates in the feeds; the text is UTC.
DATE_FORMAT = "yyyy-MM-dd HH:mm:ss"


def valid_date(col: str) -> Column:
    """The feed's date text when it matches ``DATE_FORMAT`` and names a real time, else null.

    The text is kept rather than turned into a timestamp, so results do not depend on the
    session time zone; being fixed-width, it sorts in time order."""
    parsed = F.try_to_timestamp(F.col(col), F.lit(DATE_FORMAT))
    return F.when(parsed.isNotNull() & (F.char_length(col) == 19), F.col(col))


def monthly_review_activity(review: DataFrame) -> DataFrame:
    """Per business and calendar month of the review date: ``(business_id, month, reviews,
    mean_stars, positive_share)`` over usable reviews; reviews whose date does not parse fall
    under a null month. Aggregation is partial-then-final, so a business with a large share
    of the reviews costs no more than any other."""
    dated = rating_triples(review, valid_date("date").alias("_at"))
    month = F.to_date(F.concat(F.substring("_at", 1, 7), F.lit("-01"))).alias("month")
    return dated.groupBy("business_id", month).agg(
        F.count("*").alias("reviews"),
        F.avg("stars").alias("mean_stars"),
        F.avg((F.col("stars") > 3).cast("double")).alias("positive_share"),
    )


def user_review_profile(users: DataFrame, review: DataFrame) -> DataFrame:
    """Per listed user: ``(user_id, name, fans, reviews, mean_stars, businesses,
    first_review, last_review)`` over usable reviews, the first and last review times as
    date text; users without reviews get 0 and nulls. Reviews are aggregated per user
    before the join with the profiles."""
    dated = rating_triples(review, valid_date("date").alias("_at"))
    per_user = dated.groupBy("user_id").agg(
        F.count("*").alias("reviews"),
        F.avg("stars").alias("mean_stars"),
        F.count_distinct("business_id").alias("businesses"),
        F.min("_at").alias("first_review"),
        F.max("_at").alias("last_review"),
    )
    profiles = users.where(F.col("user_id").isNotNull()).select("user_id", "name", "fans")
    joined = profiles.join(per_user, "user_id", "left")
    return joined.select(
        "user_id", "name", "fans",
        F.coalesce("reviews", F.lit(0)).alias("reviews"), "mean_stars",
        F.coalesce("businesses", F.lit(0)).alias("businesses"), "first_review", "last_review",
    )


def review_date_quality(review: DataFrame) -> DataFrame:
    """Date problems per business in the raw review feed, rows counted as delivered:
    ``(business_id, rows, missing_date, bad_date, earliest, latest)``. A date is missing when
    null or empty, bad when present but not a real time in ``DATE_FORMAT``; earliest and
    latest are the valid date texts."""
    date = F.col("date")
    missing = date.isNull() | (date == "")
    valid = valid_date("date")
    return (
        review.where(F.col("business_id").isNotNull())
        .groupBy("business_id")
        .agg(
            F.count("*").alias("rows"),
            F.count(F.when(missing, True)).alias("missing_date"),
            F.count(F.when(~missing & valid.isNull(), True)).alias("bad_date"),
            F.min(valid).alias("earliest"),
            F.max(valid).alias("latest"),
        )
    )
