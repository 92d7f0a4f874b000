import random
import re

import pytest
from pyspark.sql import functions as F
from reviewlens.jobs import dialog as dialog_jobs
from reviewlens.plans import loading as L
from reviewlens.plans import ratings as R
from reviewlens.schemas import BUSINESS
from reviewlens.sources.tables import read_table
from tests.helpers import  spark_rows


def test_nearest_across_the_date_line_and_in_dense_places(spark, data_root):
    from reviewlens.plans.nearby import nearby_alternatives

    def listing(name, lat, lon, is_open):
        values = {"business_id": name, "name": name, "latitude": lat, "longitude": lon, "stars": 5.0,
                  "is_open": is_open, "categories": "Cafes"}
        return tuple(values.get(f) for f in BUSINESS.fieldNames())

    far = [listing(f"f{i:03d}", 10.0 + i / 1000, 10.0, 1) for i in range(200)]
    near = [listing("east", 0.0, 179.99, 1), listing("west", 0.0, -179.98, 1)]
    rows = [*far, *near, listing("shut", 0.0, -179.999, 0), listing("odd", float("nan"), 0.0, 0)]
    found = nearby_alternatives(spark.createDataFrame(rows, BUSINESS)).collect()
    assert [(r["business_id"], r["rank"], r["other_business_id"]) for r in sorted(found)] == [
        ("shut", 1, "east"), ("shut", 2, "west"), ("shut", 3, "f199"),
    ]


def _matches(pattern: str, text: str) -> bool:
    out, i = "", 0
    while i < len(pattern):
        if pattern[i] == "\\" and pattern[i + 1 : i + 2] in ("%", "_", "\\"):
            i += 1
            out += re.escape(pattern[i])
        else:
            out += {"%": ".*", "_": "."}.get(pattern[i], re.escape(pattern[i]))
        i += 1
    return re.search(out, text, re.S) is not None


def test_patterns_find_what_they_say(spark):
    from reviewlens.functions.text import matches_pattern, pattern_start

    patterns = ["", "%", "_", "a%c", "a_c", "a\\%c", "a\\_c", "\\", "\\\\", "a\\c", "%bc", "é_", "Ab", "a%%_c\\"]
    texts = ["", "abc", "a%c", "a_c", "a\\c", "\\", "é😀", "a\nc", "abcdc\\"]
    pairs = spark.createDataFrame([(t, p) for t in texts for p in patterns], "t string, p string")
    t, p = F.col("t"), F.col("p")
    for row in pairs.select("t", "p", matches_pattern(t, p).alias("m"), pattern_start(p, 3).alias("s")).collect():
        assert row["m"] == _matches(row["p"], row["t"]), row
        assert not row["m"] or row["s"] in row["t"], row


def test_answers_at_place(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    groups = {}
    for b in read_table(spark, data_dir, "business").where("state = 'NV' AND city = 'North Las Vegas' AND stars >= 4").collect():
        if b["categories"] is not None:
            hours = (0,) if b["hours"] is None else (1, *[(v is not None, v or "") for v in b["hours"]])
            key = (b["categories"], b["name"], b["stars"], hours)
            groups[key] = groups.get(key, 0) + 1
    ordered = sorted(groups, key=lambda g: (-g[2], -groups[g], g[1], g[0], g[3]))
    asked = {(r["turn_id"], r["item_pos"]): r for r in dialog_jobs.extract_slots(spark, data_dir).collect()}
    found = dialog_jobs.answer_requests_at_place(spark, data_dir).collect()
    assert len(found) == len(asked)
    for row in found:
        slot = asked[row["turn_id"], row["item_pos"]]
        names = None if slot["malformed"] else [g[1] for g in ordered if _matches(slot["category"], g[0])][:3]
        assert row["names"] == names and row["city"] == slot["city"]
        assert (row["answer"] is None) == slot["malformed"]


def test_all_test_ratings_predicted_better_than_by_the_mean(spark, data_root):
    split = R.split_ratings(R.rating_triples(read_table(spark, f"{data_root}/sf0.01", "review")))
    predicted = R.predict_all_ratings(split)
    assert spark_rows(predicted.drop("prediction")) == spark_rows(split.where("split = 'test'").drop("split"))
    assert predicted.where("prediction BETWEEN 1 AND 5").count() == predicted.count()
    errors = {r["method"]: r["rmse"] for r in R.prediction_errors(predicted, split).collect()}
    assert errors["prediction"] < errors["mean"]
    other = split.withColumn("stars", F.when(F.col("split") == "test", F.lit(1.0)).otherwise(F.col("stars")))
    assert spark_rows(R.predict_all_ratings(other).drop("stars"), 12) == spark_rows(predicted.drop("stars"), 12)


def test_refresh_accounts_for_every_row(spark, data_root, scratch):
    data_dir = f"{data_root}/odd"
    feeds = {feed: read_table(spark, data_dir, feed) for feed in L.LOADS}
    first = spark_rows(L.refresh_tables(feeds, scratch))
    assert spark_rows(L.refresh_tables(feeds, scratch)) == first
    report = {r[0]: r[1:] for r in first}
    assert set(report) == set(feeds)
    for delivered, written, rejected, repeated, _ in report.values():
        assert delivered == written + rejected + repeated and repeated >= 0
    business = {r[0] for r in spark.read.parquet(f"{scratch}/business").select("business_id").collect()}
    users = {r[0] for r in spark.read.parquet(f"{scratch}/users").select("user_id").collect()}
    for feed in ("review", "tip"):
        ids = spark.read.parquet(f"{scratch}/{feed}").select("business_id", "user_id").collect()
        unknown = sum((b is not None and b not in business) or (u is not None and u not in users) for b, u in ids)
        assert report[feed][4] == unknown
