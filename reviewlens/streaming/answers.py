"""Answers and demand counts for business searches, as the log streams in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reviewlens.plans.dialog import (
    answer_by,
    clean_turns,
    reply_items,
    with_directives,
    with_routes,
    with_slots,
)
from reviewlens.session import fresh_path
from reviewlens.streaming.search_index import SearchIndex
from reviewlens.streaming.source import run_to_end


def distinct_turns(turns: DataFrame, horizon: str | None = None) -> DataFrame:
    """Each turn once. Without ``horizon`` every turn id is remembered; with one (such as
    '1 day'), ids are forgotten once ``received_at`` is that far behind, which bounds the
    state at the cost of letting a redelivery later than the horizon through."""
    if horizon is None:
        return turns.dropDuplicates(["turn_id"])
    return turns.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(["turn_id"])


def search_rows(turns: DataFrame) -> DataFrame:
    """Search requests with their slots; row-by-row, so it runs on streams too."""
    routed = with_routes(with_directives(reply_items(clean_turns(turns))))
    return with_slots(routed.where(F.col("action") == "search"))


def stream_answers(
    turns: DataFrame,
    business: DataFrame,
    folder: str,
    checkpoint: str,
    k: int = 3,
    min_stars: float = 4,
    horizon: str | None = None,
) -> StreamingQuery:
    """Answer search requests micro-batch by micro-batch. Each batch's answers are written to
    ``<folder>/batch_id=<id>`` in overwrite mode, so a batch replayed after a failure
    replaces its own output; redelivered turns are dropped before answering.

    The listings are read once, into a search index; a micro-batch reads only the parts of it
    that its requests ask for."""
    requests = search_rows(distinct_turns(turns, horizon))
    index = SearchIndex.build(business, fresh_path(business.sparkSession, "search-index"), k, min_stars)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        answers = answer_by(batch, index.best_names)
        answers.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return run_to_end(requests.writeStream.foreachBatch(write_batch), checkpoint)


def read_answers(spark: SparkSession, folder: str) -> DataFrame:
    """All answers written by ``stream_answers``."""
    return spark.read.parquet(folder).drop("batch_id")


def stream_search_demand(
    turns: DataFrame, folder: str, checkpoint: str, horizon: str | None = None
) -> StreamingQuery:
    """Running count of search requests per (city, category), text compared exactly;
    malformed requests count under a null city and category. The counts live in the
    checkpointed state; after every micro-batch the whole count table is written to
    ``<folder>/batch_id=<id>``."""
    slots = search_rows(distinct_turns(turns, horizon))
    ok = ~F.col("malformed")
    counts = slots.select(
        F.when(ok, F.col("city")).alias("city"), F.when(ok, F.col("category")).alias("category")
    ).groupBy("city", "category").agg(F.count("*").alias("requests"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(write_batch)
    return run_to_end(writer, checkpoint)


def read_latest_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The counts written by the latest micro-batch of ``stream_search_demand``."""
    written = spark.read.parquet(folder)
    latest = written.agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, "batch_id").drop("batch_id")
