import json
import os

import pytest
from pyspark.sql import functions as F

from reviewlens.jobs import storage as jobs
from reviewlens.plans import exports as E
from reviewlens.plans import loading as L
from reviewlens.schemas import BUSINESS
from reviewlens.sources.tables import read_table
from tests import dialog_rules as ref
from tests.helpers import assert_same_rows, spark_rows

EXACT = [
    "load_reviews",
    "load_users",
    "load_tips",
    "load_caller_directory",
    "export_state_reviews",
    "export_business_names",
    "shrink_datasets",
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", EXACT)
def test_matches_sql(spark, data_root, folder, name):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(getattr(jobs, name)(spark, data_dir), data_dir, name)


def test_review_quarantine_reasons_and_rerun(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "review")
    first = L.load_reviews(raw, scratch)
    table_rows = spark_rows(first.table)
    again = L.load_reviews(raw, scratch)
    assert spark_rows(again.table) == table_rows
    rows = [r.asDict() for r in raw.collect()]

    def reason(r):
        for col in ("review_id", "user_id", "business_id", "stars"):
            if r[col] is None:
                return f"null_{col}"
        if not 1 <= r["stars"] <= 5:
            return "stars_out_of_range"
        return None

    want = sorted(reason(r) for r in rows if reason(r))
    got = sorted(r["reason"] for r in again.quarantine.collect())
    assert got == want
    assert again.quarantine.count() + sum(1 for r in rows if not reason(r)) == len(rows)
    assert again.table.count() == again.table.select("review_id").distinct().count()


def test_business_load_keeps_structs_and_lists_conflicts(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "business")
    loaded = L.load_businesses(raw, scratch)
    valid = raw.where(F.col("business_id").isNotNull() & F.col("name").isNotNull())
    assert loaded.table.count() == valid.select("business_id").distinct().count()
    assert loaded.table.schema == BUSINESS
    assert loaded.table.exceptAll(valid).count() == 0
    variants = valid.distinct().groupBy("business_id").count().where("count >= 2").count()
    assert loaded.side["conflicts"].count() == variants
    null_struct = raw.where(F.col("hours").isNull()).count() > 0
    assert not null_struct or loaded.table.where(F.col("hours").isNull()).count() > 0


def test_dialog_turn_load(spark, data_root, scratch):
    raw = read_table(spark, f"{data_root}/odd", "dialog_turn")
    loaded = L.load_dialog_turns(raw, scratch)
    rows = [r.asDict() for r in raw.collect()]
    first = {r["turn_id"]: r for r in ref.first_deliveries(rows)}
    got = {r["turn_id"]: r for r in loaded.table.collect()}
    assert set(got) == set(first)
    counts = {}
    for r in rows:
        counts[r["turn_id"]] = counts.get(r["turn_id"], 0) + 1
    for turn_id, r in got.items():
        valid, items, intents = ref.parse(first[turn_id]["payload"])
        assert r["valid"] == valid
        assert r["generic_texts"] == [t for kind, t in items if kind == "text"]
        assert r["intents"] == intents
        assert r["deliveries"] == counts[turn_id]
        assert r["received_at"] == first[turn_id]["received_at"]
    assert loaded.quarantine.count() == sum(1 for r in got.values() if not r["valid"])


def test_export_rejects_existing_folder(spark, data_root, scratch):
    business = read_table(spark, f"{data_root}/sf0.001", "business")
    review = read_table(spark, f"{data_root}/sf0.001", "review")
    path = os.path.join(scratch, "az")
    first = spark_rows(E.export_state_reviews(business, review, path))
    with pytest.raises(Exception):
        E.export_state_reviews(business, review, path)
    again = E.export_state_reviews(business, review, path, mode="overwrite")
    assert spark_rows(again) == first


def test_json_round_trip_keeps_nulls_structs_and_text(spark, scratch):
    rows = [
        ("a", "tab\there\nnew line", None, None),
        ("b", "café \U0001f32e  ", {"RestaurantsPriceRange2": None, "BusinessAcceptsCreditCards": None, "WiFi": None}, 4.5),
        ("c", None, {"RestaurantsPriceRange2": "None", "BusinessAcceptsCreditCards": "True", "WiFi": None}, 0.1),
    ]
    schema = "business_id string, name string, attributes struct<RestaurantsPriceRange2:string,BusinessAcceptsCreditCards:string,WiFi:string>, stars double"
    df = spark.createDataFrame(rows, schema)
    from reviewlens.sources.json_io import json_roundtrip

    back = json_roundtrip(df, os.path.join(scratch, "rt"))
    assert spark_rows(back, 12) == spark_rows(df, 12)
    lines = []
    for name in sorted(os.listdir(os.path.join(scratch, "rt"))):
        if name.endswith(".json"):
            with open(os.path.join(scratch, "rt", name), encoding="utf-8") as f:
                lines += [json.loads(x) for x in f if x.strip()]
    assert {"business_id": "a", "name": "tab\there\nnew line"} in lines


def test_shrink_writes_seven_business_columns(spark, data_root, scratch):
    d = f"{data_root}/sf0.001"
    out = E.shrink_datasets(
        read_table(spark, d, "review"), read_table(spark, d, "users"), read_table(spark, d, "business"),
        scratch, n=5,
    )
    assert sorted(tuple(r) for r in out.collect()) == [("business", 5), ("review", 5), ("users", 5)]
    back = spark.read.json(os.path.join(scratch, "business"))
    assert sorted(back.columns) == sorted(E.EXTRACT_BUSINESS_COLUMNS)


def test_jobs_read_json_feeds_when_there_is_no_parquet(spark, data_root, scratch):
    from reviewlens.jobs import business as business_jobs
    from reviewlens.jobs import dialog as dialog_jobs
    from reviewlens.schemas import FEEDS

    parquet_dir = f"{data_root}/sf0.001"
    for name in FEEDS:
        read_table(spark, parquet_dir, name).write.json(os.path.join(scratch, f"{name}.json"))
    for job in (business_jobs.top_business_names, dialog_jobs.answer_requests):
        assert spark_rows(job(spark, scratch)) == spark_rows(job(spark, parquet_dir))
