import math

import pytest

from reviewlens.jobs import reviews as jobs
from reviewlens.operators.profiling import describe_columns, preview, schema_report
from reviewlens.plans import ratings as R
from reviewlens.sources.tables import read_table
from tests.helpers import duck_rows

QUERIES = [
    "positive_review_flags",
    "positive_reviews",
    "named_positive_reviews",
    "high_review_counts",
    "business_review_summary",
    "state_review_stats",
    "most_reviewed_businesses",
    "orphan_reviews",
    "approx_star_quantiles_by_city",
    "rating_triples",
    "index_ids",
    "encode_ratings",
    "split_ratings",
    "mean_baseline_rmse",
    "business_mean_baseline_rmse",
    "cold_test_rows",
    "ratings_overview",
    "monthly_review_activity",
    "user_review_profile",
    "review_date_quality",
]


def test_index_is_dense_and_ordered_with_many_partitions(spark, data_root):
    triples = R.rating_triples(read_table(spark, f"{data_root}/odd", "review"))
    for column in ("user_id", "business_id"):
        rows = R.dense_index(triples, column, partitions=13).collect()
        rows.sort(key=lambda r: r["idx"])
        assert [r["idx"] for r in rows] == list(range(len(rows)))
        keys = [(-r["count"], r["id"]) for r in rows]
        assert keys == sorted(keys)


def test_split_ignores_partitioning(spark, data_root):
    triples = R.rating_triples(read_table(spark, f"{data_root}/sf0.01", "review"))
    a = R.split_ratings(triples).select("review_id", "split")
    b = R.split_ratings(triples.repartition(17, "user_id")).select("review_id", "split")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_approx_reviewers_within_tolerance(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    got = {r[0]: r[1] for r in jobs.approx_reviewers_per_business(spark, data_dir).collect()}
    exact = dict(
        duck_rows(
            data_dir,
            "SELECT business_id, count(DISTINCT user_id) FROM review "
            "WHERE business_id IS NOT NULL GROUP BY business_id",
        )
    )
    assert got.keys() == exact.keys()
    errors = []
    for business_id, n in exact.items():
        assert abs(got[business_id] - n) <= math.ceil(0.1 * n)
        if n:
            errors.append(abs(got[business_id] - n) / n)
    assert sum(errors) / len(errors) <= 0.03


def test_describe_ratings(spark, data_root):
    data_dir = f"{data_root}/odd"
    rows = {r["summary"]: r for r in jobs.describe_ratings(spark, data_dir).collect()}
    assert list(rows) == ["count", "mean", "stddev", "min", "max"]
    (n, mean, sd, lo, hi, ulo, uhi, un) = duck_rows(
        data_dir,
        "SELECT count(stars), avg(stars), stddev_samp(stars), min(stars), max(stars), "
        "min(user_id), max(user_id), count(user_id) FROM review",
    )[0]
    assert int(rows["count"]["stars"]) == n and int(rows["count"]["user_id"]) == un
    assert math.isclose(float(rows["mean"]["stars"]), mean, rel_tol=1e-6)
    assert math.isclose(float(rows["stddev"]["stars"]), sd, rel_tol=1e-6)
    assert float(rows["min"]["stars"]) == lo and float(rows["max"]["stars"]) == hi
    assert rows["min"]["user_id"] == ulo and rows["max"]["user_id"] == uhi
    assert rows["mean"]["user_id"] is None and rows["stddev"]["business_id"] is None


def test_describe_small_input(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", None)], "id string, x double")
    rows = {r["summary"]: r for r in describe_columns(df, numeric=["x"], text=["id"]).collect()}
    assert rows["count"]["x"] == "1" and rows["stddev"]["x"] is None
    assert rows["min"]["id"] == "a" and rows["max"]["id"] == "b"


def test_schema_report_lists_nested_fields(spark, data_root):
    business = read_table(spark, f"{data_root}/sf0.001", "business")
    rows = {r["path"]: r for r in schema_report(business).collect()}
    assert rows["attributes"]["type"].startswith("struct<RestaurantsPriceRange2:string")
    assert rows["attributes.WiFi"]["depth"] == 1 and rows["attributes.WiFi"]["position"] == 2
    assert rows["hours.Sunday"]["position"] == 6
    assert rows["business_id"]["depth"] == 0 and rows["is_open"]["type"] == "bigint"
    assert len(rows) == 13 + 3 + 7


def test_preview_truncates_by_code_point(spark):
    df = spark.createDataFrame(
        [("é" * 25, 3.0), ("short", None), ("x" * 20, 1.5)], "text string, stars double"
    )
    rows = sorted(preview(df, n=5).collect(), key=lambda r: r["text"])
    assert rows[0]["text"] == "short" and rows[0]["stars"] is None
    assert rows[1]["text"] == "x" * 20
    assert rows[2]["text"] == "é" * 17 + "..." and rows[2]["stars"] == "3.0"
    assert preview(df, n=2).count() == 2


def test_positive_flag_nulls(spark):
    df = spark.createDataFrame(
        [("a", "b", 3.0), ("c", "b", 3.5), ("d", "b", None)], "review_id string, business_id string, stars double"
    )
    from reviewlens.plans.reviews import positive_review_flags

    flags = {r[0]: r[3] for r in positive_review_flags(df).collect()}
    assert flags == {"a": False, "c": True, "d": None}


def test_combined_dictionaries_restart_numbering_per_column(spark, data_root):
    triples = R.rating_triples(read_table(spark, f"{data_root}/odd", "review"))
    rows = R.dense_indexes(triples, ("user_id", "business_id"), partitions=7).collect()
    for column in ("user_id", "business_id"):
        part = sorted((r for r in rows if r["column"] == column), key=lambda r: r["idx"])
        assert [r["idx"] for r in part] == list(range(len(part)))
        keys = [(-r["count"], r["id"]) for r in part]
        assert keys == sorted(keys)
