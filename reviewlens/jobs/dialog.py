"""Dialog-log queries over a folder of feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewlens.plans import dialog as D
from reviewlens.plans.advice import ratings_when_recommended as ratings_then_and_since
from reviewlens.plans.ratings import rating_triples
from reviewlens.plans.spelling import answer_misspelt_requests as answer_misspelt
from reviewlens.session import fresh_path
from reviewlens.sources.tables import read_table


def _turns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dialog_turn")


def _business(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "business")


def _callers(spark: SparkSession, data_dir: str) -> DataFrame:
    turns = D.normalize_turns(_turns(spark, data_dir))
    return D.identify_callers(turns, read_table(spark, data_dir, "caller_directory"))


def _answers(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.answer_requests(D.search_requests(_turns(spark, data_dir)), _business(spark, data_dir))


def normalize_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """One clean row per distinct turn of the assistant log."""
    return D.normalize_turns(_turns(spark, data_dir))


def identify_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and email of the caller of every turn, 'Sir' for unknown callers."""
    return _callers(spark, data_dir)


def dialog_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text sent to the chat service per turn: the speech or an identity line."""
    turns = D.normalize_turns(_turns(spark, data_dir))
    return D.dialog_inputs(turns, _callers(spark, data_dir))


def flatten_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per text item of every reply payload, with the turn's intents."""
    return D.flatten_responses(_turns(spark, data_dir))


def extract_directives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directive and arguments of every reply text, split at '::'."""
    return D.extract_directives(_turns(spark, data_dir))


def route_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reply text labelled greet, search, end or reply."""
    return D.route_responses(_turns(spark, data_dir))


def extract_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category, quality and city of every search request."""
    return D.extract_slots(_turns(spark, data_dir))


def sessionize_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session number of every turn per caller; a goodbye closes a session."""
    return D.sessionize_turns(_turns(spark, data_dir))


def caller_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, time span, searches and ending of every caller session."""
    return D.caller_session_summary(_turns(spark, data_dir))


def answer_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request answered with the best matching names and a sentence."""
    return _answers(spark, data_dir)


def answer_requests_at_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request answered from the listings of North Las Vegas, categories read as
    patterns."""
    requests = D.search_requests(_turns(spark, data_dir))
    return D.answer_requests_at_place(requests, _business(spark, data_dir))


def search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests and unanswered requests per searched city and category."""
    return D.search_demand(_answers(spark, data_dir))


def unanswered_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search requests that matched no business."""
    return D.unanswered_searches(_answers(spark, data_dir))


def dialog_log_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redeliveries, missing callers and unusable payloads of the log."""
    return D.dialog_log_quality(_turns(spark, data_dir))


def approx_distinct_callers_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct turns and estimated distinct callers per UTC day."""
    return D.approx_distinct_callers_per_day(_turns(spark, data_dir))


def reply_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the transcripts table (overwrite, so a rerun leaves the same rows) and reads it
    back."""
    path = fresh_path(spark, "transcripts")
    D.reply_transcripts(_turns(spark, data_dir), _business(spark, data_dir)).write.mode(
        "overwrite"
    ).parquet(path)
    return spark.read.parquet(path)


def caller_activity_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Turns, sessions, searches and unanswered searches per caller and UTC day."""
    return D.caller_activity_by_day(_turns(spark, data_dir), _business(spark, data_dir))


def answer_misspelt_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every search request answered by the nearest known city and category."""
    return answer_misspelt(D.search_requests(_turns(spark, data_dir)), _business(spark, data_dir))


def ratings_when_recommended(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each recommended business was rated before it was recommended, and since."""
    reviews = rating_triples(read_table(spark, data_dir, "review"), F.col("date"))
    requests = D.search_requests(_turns(spark, data_dir))
    return ratings_then_and_since(requests, _business(spark, data_dir), reviews)
