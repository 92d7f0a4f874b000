"""Feeds stored as tables in a folder, one table per feed name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException
from pyspark.sql.types import StructType

from reviewlens.schemas import FEEDS


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Location of table ``name`` in ``data_dir``: ``<data_dir>/<name>.<fmt>``."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


def read_feed(
    spark: SparkSession, path: str, schema: StructType | None, fmt: str = "parquet"
) -> DataFrame:
    """Read a file or folder in ``fmt`` with a declared schema (inferred when ``schema`` is None).

    With Parquet, filters and column selections applied later reach the scan.
    """
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


# Formats tried, in order, when a feed's format is not given.
FEED_FORMATS = ("parquet", "json")


def read_table(
    spark: SparkSession, data_dir: str, name: str, fmt: str | None = None
) -> DataFrame:
    """Read one of the known feeds (``business``, ``review``, ...) with its declared schema,
    from ``<data_dir>/<name>.parquet`` or, when there is none, ``<name>.json`` (a JSON-lines
    file or folder). ``fmt`` forces one format."""
    if fmt is not None:
        return read_feed(spark, table_path(data_dir, name, fmt), FEEDS[name], fmt)
    for candidate in FEED_FORMATS[:-1]:
        try:
            return read_feed(spark, table_path(data_dir, name, candidate), FEEDS[name], candidate)
        except AnalysisException:
            continue
    last = FEED_FORMATS[-1]
    return read_feed(spark, table_path(data_dir, name, last), FEEDS[name], last)
