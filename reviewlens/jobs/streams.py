"""Streaming jobs over the log file of a folder of feeds, run to the end of the available
input; outputs and checkpoints go to new folders under the shared folder, and the returned
tables are read back from what the streams wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.session import fresh_path
from reviewlens.sources.tables import read_table
from reviewlens.streaming import answers as A
from reviewlens.streaming import dedupe as U
from reviewlens.streaming import sessions as S
from reviewlens.streaming.source import turn_stream

# The log is one file or a folder of part files; the pattern reads both.
LOG = "dialog_turn.parquet*"
# Files that a micro-batch takes, by size: each has fixed costs, and a log can have many small files.
BATCH_BYTES = 256 << 20


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return turn_stream(spark, f"{data_dir.rstrip('/')}/{LOG}", bytes_per_trigger=BATCH_BYTES)


def stream_dedupe_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log streamed into a table holding each turn's first delivery."""
    out = fresh_path(spark, "stream", "first_deliveries")
    U.stream_dedupe_turns(_log(spark, data_dir), f"{out}/table", f"{out}/checkpoint")
    return U.read_turns(spark, f"{out}/table")


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The session number of every turn of the log, kept current as its files stream in."""
    out = fresh_path(spark, "stream", "sessions")
    S.stream_sessions(_log(spark, data_dir), f"{out}/table", f"{out}/checkpoint")
    return S.read_sessions(spark, f"{out}/table")


def stream_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests answered micro-batch by micro-batch as the log streams in."""
    out = fresh_path(spark, "stream", "answers")
    business = read_table(spark, data_dir, "business")
    A.stream_answers(_log(spark, data_dir), business, f"{out}/table", f"{out}/checkpoint")
    return A.read_answers(spark, f"{out}/table")


def stream_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running counts of search requests per city and category as the log streams in."""
    out = fresh_path(spark, "stream", "demand")
    A.stream_search_demand(_log(spark, data_dir), f"{out}/table", f"{out}/checkpoint")
    return A.read_latest_counts(spark, f"{out}/table")
