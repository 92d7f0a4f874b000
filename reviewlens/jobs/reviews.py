"""Review, rating and profiling queries over a folder of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.operators import profiling
from reviewlens.plans import ratings as R
from reviewlens.plans import reviews as V
from reviewlens.sources.tables import read_table


def _review(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review")


def _business(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business")


def _triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rating_triples(_review(spark, data_dir))


def _split(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.split_ratings(_triples(spark, data_dir))


def positive_review_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review row marked positive when rated above three."""
    return V.positive_review_flags(_review(spark, data_dir))


def positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business id and text of every review rated above three."""
    return V.positive_reviews(_review(spark, data_dir))


def named_positive_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive reviews with the name of their business."""
    return V.named_positive_reviews(_review(spark, data_dir), _business(spark, data_dir))


def high_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews rated 4 or more of North Las Vegas businesses, per name and rating."""
    return V.high_review_counts(_business(spark, data_dir), _review(spark, data_dir))


def business_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews, mean rating and positive share per listed business."""
    return V.business_review_summary(_business(spark, data_dir), _triples(spark, data_dir))


def state_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed businesses, usable reviews and mean rating per state."""
    return V.state_review_stats(_business(spark, data_dir), _triples(spark, data_dir))


def most_reviewed_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten businesses with most usable reviews, with their names."""
    return V.most_reviewed_businesses(_business(spark, data_dir), _triples(spark, data_dir))


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose business or user id matches no listing or profile."""
    return V.orphan_reviews(
        _review(spark, data_dir), _business(spark, data_dir), read_table(spark, data_dir, "users")
    )


def describe_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, stddev, min and max of the review ids and ratings, as text."""
    return V.describe_ratings(_review(spark, data_dir))


def approx_reviewers_per_business(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business."""
    return V.approx_reviewers_per_business(_review(spark, data_dir))


def approx_star_quantiles_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 90th percentile of review ratings per state and city."""
    return V.star_quantiles_by_city(_triples(spark, data_dir), _business(spark, data_dir))


def preview_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twenty review rows rendered as text, long values cut for display."""
    return profiling.preview(_review(spark, data_dir))


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every field of the business schema, nested fields included."""
    return profiling.schema_report(_business(spark, data_dir))


def rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings, one per review: user, business and stars."""
    return _triples(spark, data_dir)


def index_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense integer dictionaries of user and business ids, most frequent first."""
    return R.index_ids(_triples(spark, data_dir))


def encode_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every usable rating with its dense user and business indexes."""
    triples = _triples(spark, data_dir)
    users, businesses = R.dictionaries(triples)
    return R.encode_ratings(triples, users, businesses)


def split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable ratings with a repeatable 80/20 train/test label."""
    return _split(spark, data_dir)


def mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of always predicting the mean training rating."""
    return R.mean_baseline_rmse(_split(spark, data_dir))


def business_mean_baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test error of predicting each business's mean training rating."""
    return R.business_mean_baseline_rmse(_split(spark, data_dir))


def cold_test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test ratings whose user or business has no training rating."""
    return R.cold_test_rows(_split(spark, data_dir))


def ratings_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, density and spread of the rating matrix."""
    return R.ratings_overview(_triples(spark, data_dir))


def monthly_review_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable reviews, mean rating and positive share per business and month."""
    review = _review(spark, data_dir)
    return V.monthly_review_activity(review)


def user_review_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listed user: reviews, mean rating given, businesses and first and last review."""
    review = _review(spark, data_dir)
    users = read_table(spark, data_dir, "users")
    return V.user_review_profile(users, review)


def review_date_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing and malformed review dates per business, with the valid date range."""
    return V.review_date_quality(_review(spark, data_dir))
