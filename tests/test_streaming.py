import os
import time
from datetime import datetime

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.plans import dialog as D
from reviewlens.schemas import BUSINESS, DIALOG_TURN
from reviewlens.sources.tables import read_table
from reviewlens.streaming import answers as A
from reviewlens.streaming import dedupe as U
from reviewlens.streaming import sessions as S
from reviewlens.streaming.corrected import CorrectedTable
from reviewlens.streaming.search_index import SearchIndex
from reviewlens.streaming.source import turn_stream
from tests import dialog_rules as ref
from tests.helpers import normalize, plan_text


def _rows(df):
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def _write_log_files(source: str, folder: str, parts: int, start: int = 0, stop: int | None = None):
    """Write the log, in received_at order, as ``parts`` files; only files start..stop-1."""
    table = pq.read_table(source)
    table = table.take(pc.sort_indices(table, sort_keys=[("received_at", "ascending")]))
    size = -(-table.num_rows // parts)
    os.makedirs(folder, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(i * size, size), os.path.join(folder, f"log-{i:03d}.parquet"))
        stamp = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"log-{i:03d}.parquet"), (stamp, stamp))


@pytest.fixture()
def log_folder(data_root, scratch):
    folder = os.path.join(scratch, "log")
    _write_log_files(f"{data_root}/odd/dialog_turn.parquet", folder, parts=6, stop=3)
    return folder


def _finish_log(data_root, folder):
    _write_log_files(f"{data_root}/odd/dialog_turn.parquet", folder, parts=6, start=3)


def test_dedupe_stream_keeps_first_delivery_across_restart(spark, data_root, scratch, log_folder):
    table, ckpt = os.path.join(scratch, "first"), os.path.join(scratch, "ck")
    U.stream_dedupe_turns(turn_stream(spark, log_folder, files_per_trigger=1), table, ckpt)
    _finish_log(data_root, log_folder)
    U.stream_dedupe_turns(turn_stream(spark, log_folder, files_per_trigger=1), table, ckpt)
    got = U.read_turns(spark, table)
    want = D.first_deliveries(read_table(spark, f"{data_root}/odd", "dialog_turn")).drop("deliveries")
    assert got.count() == got.select("turn_id").distinct().count()
    assert _rows(got) == _rows(want)


def _sessions_by_rule(raw):
    """(turn, caller, ts, received_at, is_end, session) of every turn, in arrival order."""
    turns = ref.normalized(raw)
    received = {r["turn_id"]: r["received_at"] for r in ref.first_deliveries(raw)}
    ends = {r[0] for r in ref.routes(turns) if r[3] == "end"}
    by_caller, found = {}, []
    for t in sorted(turns, key=lambda t: (received[t["turn_id"]], t["ts"], t["turn_id"])):
        seen = by_caller.get(t["caller"], 0)
        is_end = t["turn_id"] in ends
        found.append((t["turn_id"], t["caller"], t["ts"], received[t["turn_id"]], is_end, 1 + seen))
        by_caller[t["caller"]] = seen + is_end
    return found, {caller: 1 + n for caller, n in by_caller.items() if n}


@pytest.mark.parametrize("latest_first", [False, True])
def test_streams_follow_files_in_any_order(spark, data_root, scratch, latest_first):
    """Each file is a run of its own, so every one restarts from the checkpoints."""
    log, first, sessions = (os.path.join(scratch, name) for name in ("log", "first", "sessions"))
    source = f"{data_root}/odd/dialog_turn.parquet"
    for part in sorted(range(4), reverse=latest_first):
        _write_log_files(source, log, parts=4, start=part, stop=part + 1)
        U.stream_dedupe_turns(turn_stream(spark, log), first, os.path.join(scratch, "ck1"), ids_per_bucket=100)
        S.stream_sessions(turn_stream(spark, log), sessions, os.path.join(scratch, "ck2"), ids_per_bucket=100)
    turns = read_table(spark, f"{data_root}/odd", "dialog_turn")
    assert _rows(U.read_turns(spark, first)) == _rows(D.first_deliveries(turns).drop("deliveries"))
    want, open_sessions = _sessions_by_rule([r.asDict() for r in turns.collect()])
    assert _rows(S.read_sessions(spark, sessions)) == sorted((tuple(normalize(v) for v in r) for r in want), key=repr)
    callers = {r["caller"]: r["session_no"] for r in S.read_open_sessions(spark, sessions).collect()}
    assert {c: n for c, n in callers.items() if n > 1} == open_sessions


def test_a_later_file_with_the_earlier_delivery_corrects_the_turn(spark, data_root, scratch):
    """Made-up redeliveries: the first file holds each turn's second delivery."""
    log, first = os.path.join(scratch, "log"), os.path.join(scratch, "first")
    turns = D.first_deliveries(read_table(spark, f"{data_root}/odd", "dialog_turn")).drop("deliveries")
    later = turns.withColumn("received_at", F.col("received_at") + F.expr("INTERVAL 1 HOUR"))
    for k, deliveries in enumerate((later, turns, later)):
        deliveries.coalesce(1).write.mode("append").parquet(log)
        U.stream_dedupe_turns(turn_stream(spark, log), first, os.path.join(scratch, "ck"))
        assert _rows(U.read_turns(spark, first)) == _rows(turns if k else later)


def test_corrected_table_replays_a_batch_and_keeps_two_copies(spark, scratch):
    schema = T.StructType([T.StructField("k", T.LongType()), T.StructField("n", T.LongType())])
    table = CorrectedTable(spark, os.path.join(scratch, "sums"), schema, F.col("k") % 3)

    def add(batch_id, *rows):
        summed = lambda df: df.groupBy("k").agg(F.sum("n").alias("n"))
        old, new = table.merge(batch_id, spark.createDataFrame(list(rows), schema), summed)
        return sorted(map(tuple, old.collect())), sorted(map(tuple, new.collect()))

    assert table.read().collect() == []
    assert add(0, (1, 5), (2, 1)) == ([], [(1, 5), (2, 1)])
    for _ in range(3):  # a batch that failed and runs again counts once
        assert add(1, (1, 1), (4, 7)) == ([(1, 5)], [(1, 6), (4, 7)])
    for batch_id in range(2, 8):
        add(batch_id, (2, 1))
    add(8)
    assert sorted(map(tuple, table.read().collect())) == [(1, 6), (2, 7), (4, 7)]
    stored = spark.read.parquet(os.path.join(scratch, "sums", "rows"))
    assert stored.count() <= 2 * 3


def test_answer_stream_equals_batch_answers(spark, data_root, scratch, log_folder):
    business = read_table(spark, f"{data_root}/odd", "business")
    out, ckpt = os.path.join(scratch, "answers"), os.path.join(scratch, "ck")
    A.stream_answers(turn_stream(spark, log_folder, files_per_trigger=1), business, out, ckpt)
    _finish_log(data_root, log_folder)
    A.stream_answers(turn_stream(spark, log_folder, files_per_trigger=1), business, out, ckpt)
    got = A.read_answers(spark, out)
    raw = read_table(spark, f"{data_root}/odd", "dialog_turn")
    want = D.answer_requests(D.search_requests(raw), business)
    assert _rows(got) == _rows(want)


def test_search_index_answers_like_the_listings_and_reads_only_its_parts(spark, data_root, scratch):
    business = read_table(spark, f"{data_root}/sf0.01", "business")
    index = SearchIndex.build(business, os.path.join(scratch, "index"))
    requests = D.search_requests(read_table(spark, f"{data_root}/sf0.01", "dialog_turn"))
    wanted = requests.where(~F.col("malformed")).select("city", "category").distinct()
    odd = spark.createDataFrame([("Las Vegas", ""), ("Las Vegas", "é"), ("", "a"), ("Tempe", "Me%")], wanted.schema)
    wanted = wanted.union(odd).distinct()
    assert _rows(index.best_names(wanted)) == _rows(D.best_names(business, wanted)) != []
    one = spark.createDataFrame([("Las Vegas", "Mexican")], wanted.schema)
    plan = plan_text(index.best_names(one))
    assert "business.parquet" not in plan and plan.count("PartitionFilters: [isnotnull(part") == 2


def test_one_callers_sessions_are_numbered_by_several_tasks(spark, data_root, scratch):
    log, sessions = os.path.join(scratch, "log"), os.path.join(scratch, "sessions")
    turns = read_table(spark, f"{data_root}/odd", "dialog_turn")
    nobody = F.lit(None).cast("string")
    turns.withColumns({"from_number": nobody, "to_number": nobody}).write.parquet(log)
    S.stream_sessions(turn_stream(spark, log), sessions, os.path.join(scratch, "ck"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        S.read_sessions(spark, sessions).write.parquet(os.path.join(scratch, "numbered"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(os.path.join(scratch, "numbered"))
    assert files.select("caller").distinct().count() == 1
    assert files.select(F.input_file_name()).distinct().count() > 1


def test_demand_stream_equals_batch_counts(spark, data_root, scratch, log_folder):
    out, ckpt = os.path.join(scratch, "demand"), os.path.join(scratch, "ck")
    A.stream_search_demand(turn_stream(spark, log_folder, files_per_trigger=1), out, ckpt)
    time.sleep(0.01)
    _finish_log(data_root, log_folder)
    A.stream_search_demand(turn_stream(spark, log_folder, files_per_trigger=1), out, ckpt)
    got = A.read_latest_counts(spark, out)
    raw = [r.asDict() for r in read_table(spark, f"{data_root}/odd", "dialog_turn").collect()]
    counts = {}
    for turn_id, pos, category, _, city, malformed in ref.slots(ref.normalized(raw)):
        key = (None, None) if malformed else (city, category)
        counts[key] = counts.get(key, 0) + 1
    want = [(c, g, n) for (c, g), n in counts.items()]
    assert _rows(got) == sorted((tuple(normalize(v) for v in r) for r in want), key=repr)


def test_bounded_dedupe_state_gives_same_answers_within_horizon(spark, data_root, scratch, log_folder):
    business = read_table(spark, f"{data_root}/odd", "business")
    out, ckpt = os.path.join(scratch, "answers"), os.path.join(scratch, "ck")
    A.stream_answers(
        turn_stream(spark, log_folder, files_per_trigger=1), business, out, ckpt, horizon="2 days"
    )
    _finish_log(data_root, log_folder)
    A.stream_answers(
        turn_stream(spark, log_folder, files_per_trigger=1), business, out, ckpt, horizon="2 days"
    )
    got = A.read_answers(spark, out)
    raw = read_table(spark, f"{data_root}/odd", "dialog_turn")
    want = D.answer_requests(D.search_requests(raw), business)
    assert _rows(got) == _rows(want)


def test_log_in_one_file_and_in_a_folder_stream_alike(spark, data_root, scratch):
    from reviewlens.jobs import streams

    for name in ("dialog_turn", "business"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch}/{name}.parquet")
    for job in (streams.stream_dedupe_turns, streams.stream_answers, streams.stream_search_demand):
        whole, parts = (job(spark, folder) for folder in (f"{data_root}/sf0.001", scratch))
        assert whole.count() == parts.count() > 0


@pytest.mark.parametrize("name", ["stream_search_demand", "stream_answers", "stream_sessions", "stream_dedupe_turns"])
def test_small_files_share_a_micro_batch(spark, scratch, monkeypatch, name):
    from reviewlens.jobs import streams

    at = datetime(2024, 1, 1)  # made-up turns
    turns = spark.createDataFrame([(k, at, at, "1", "2", "hello", None) for k in range(12)], DIALOG_TURN)
    turns.repartition(4).write.parquet(f"{scratch}/dialog_turn.parquet")
    spark.createDataFrame([], BUSINESS).write.parquet(f"{scratch}/business.parquet")
    monkeypatch.setattr(streams, "fresh_path", lambda *_: f"{scratch}/out")
    getattr(streams, name)(spark, scratch)
    assert [batch for batch in os.listdir(f"{scratch}/out/checkpoint/offsets") if batch.isdigit()] == ["0"]
