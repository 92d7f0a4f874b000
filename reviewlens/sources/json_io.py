"""JSON-lines folders: the exchange format of the exports and extracts."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def json_scan(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a JSON-lines file or folder, nested objects included.

    With ``schema`` the declared types are used and no inference pass runs; without it Spark
    infers the schema (fields sorted by name, objects as structs, bad lines in
    ``_corrupt_record``).
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def json_sink(df: DataFrame, path: str, single_file: bool = False, mode: str = "error") -> None:
    """Write ``df`` as a folder of JSON lines.

    Null fields are left out of a line; a null struct is left out while a struct whose fields
    are all null is written as ``{}``, so the two stay apart on reading back. ``mode`` is
    Spark's save mode: the default makes an existing folder an error. ``single_file`` asks for
    one part file, which funnels the last stage through one task, so it is off by default.
    """
    if single_file:
        df = df.repartition(1)
    df.write.mode(mode).json(path)


def json_roundtrip(df: DataFrame, path: str, mode: str = "error") -> DataFrame:
    """Save ``df`` as JSON lines and read the whole folder back with the same schema.

    Reading the written table cuts the lineage of ``df``, so later steps start from storage.
    """
    json_sink(df, path, mode=mode)
    return json_scan(df.sparkSession, path, df.schema)


def table_from_rows(
    spark: SparkSession, rows: Iterable[tuple | dict], schema: StructType | str
) -> DataFrame:
    """A small table from rows held by the caller, such as parameters or a short lookup."""
    return spark.createDataFrame(list(rows), schema)
