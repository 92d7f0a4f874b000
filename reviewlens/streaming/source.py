"""The assistant log read as a stream of files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reviewlens.schemas import DIALOG_TURN


def turn_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    files_per_trigger: int | None = None,
    fmt: str = "parquet",
    bytes_per_trigger: int | None = None,
) -> DataFrame:
    """New files of ``folder`` (those whose name matches ``pattern`` when given) as a stream
    of dialog turns with the declared schema. ``files_per_trigger`` bounds how many files
    one micro-batch takes; ``bytes_per_trigger`` bounds their size instead."""
    reader = spark.readStream.format(fmt).schema(DIALOG_TURN)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", bytes_per_trigger)
    return reader.load(folder)


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in as many micro-batches as the source allows, and
    wait for it. Progress is kept in ``checkpoint``, so a later run continues from there."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
