"""Caller session numbers kept current as turns arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reviewlens.plans.dialog import clean_turns, sessionize, turn_flags
from reviewlens.streaming.corrected import CorrectedTable
from reviewlens.streaming.dedupe import IDS_PER_BUCKET, earliest
from reviewlens.streaming.source import run_to_end

TURN = T.StructType(
    [
        T.StructField("turn_id", T.LongType()),
        T.StructField("caller", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("is_end", T.BooleanType()),
    ]
)
CALLER = T.StructType([T.StructField("caller", T.StringType()), T.StructField("ends", T.LongType())])
CALLER_BUCKETS = 64


def _turns(spark: SparkSession, folder: str, ids_per_bucket: int = IDS_PER_BUCKET) -> CorrectedTable:
    return CorrectedTable(spark, f"{folder}/turns", TURN, F.floor(F.col("turn_id") / ids_per_bucket))


def _callers(spark: SparkSession, folder: str) -> CorrectedTable:
    return CorrectedTable(spark, f"{folder}/callers", CALLER, F.pmod(F.xxhash64("caller"), F.lit(CALLER_BUCKETS)))


def _ends(turns: DataFrame, sign: int) -> DataFrame:
    """How many ending turns each caller has, times ``sign``."""
    return turns.groupBy("caller").agg((F.sum(F.col("is_end").cast("long")) * sign).alias("ends"))


def _added_up(callers: DataFrame) -> DataFrame:
    return callers.groupBy("caller").agg(F.sum("ends").alias("ends"))


def stream_sessions(
    log: DataFrame, folder: str, checkpoint: str, ids_per_bucket: int = IDS_PER_BUCKET
) -> StreamingQuery:
    """Follow the raw log and keep in ``folder`` what session numbers need: the first delivery of
    every turn, and one record per caller with their ending turns so far.

    Files may come in any order. A turn that arrived before others already seen, or an earlier
    delivery of a known turn, moves the numbers of later turns; ``read_sessions`` gives them as
    the whole log so far has them. A micro-batch rewrites only the buckets of its own turns and
    callers.
    """
    clean = turn_flags(clean_turns(log)).select(*TURN.names)

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        old, new = _turns(spark, folder, ids_per_bucket).merge(batch_id, earliest(batch), earliest)
        change = _added_up(_ends(new, 1).unionByName(_ends(old, -1)))
        known = _callers(spark, folder)
        known.merge(batch_id, change.where(F.col("ends") != 0), _added_up)

    return run_to_end(clean.writeStream.foreachBatch(follow), checkpoint)


def read_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Every turn with its ``session_no``: 1 plus the caller's ending turns that arrived before
    it, by (received_at, ts, turn_id)."""
    turns = sessionize(_turns(spark, folder).read(), order=("received_at", "ts", "turn_id"))
    return turns.select(*TURN.names, "session_no")


def read_open_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The session that each caller's next turn will join: ``(caller, session_no)``, for callers
    who have ended one."""
    return _callers(spark, folder).read().select("caller", (F.col("ends") + 1).alias("session_no"))
