"""Looking at a table: its schema, summary statistics and a short preview."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.functions.text import display_text

SCHEMA_REPORT = T.StructType(
    [
        T.StructField("path", T.StringType(), False),
        T.StructField("type", T.StringType(), False),
        T.StructField("nullable", T.BooleanType(), False),
        T.StructField("depth", T.IntegerType(), False),
        T.StructField("position", T.IntegerType(), False),
    ]
)


def _walk(struct: T.StructType, prefix: str, depth: int):
    for position, field in enumerate(struct.fields):
        path = f"{prefix}{field.name}"
        yield (path, field.dataType.simpleString(), field.nullable, depth, position)
        if isinstance(field.dataType, T.StructType):
            yield from _walk(field.dataType, f"{path}.", depth + 1)


def schema_report(df: DataFrame) -> DataFrame:
    """One row per field at any depth: dotted ``path``, DDL ``type``, ``nullable``, ``depth``
    (0 at the top) and ``position`` among its siblings. Array elements are not listed.

    Only the schema is read, never the rows, so the report is a small table built from it.
    """
    rows = list(_walk(df.schema, "", 0))
    return df.sparkSession.createDataFrame(rows, SCHEMA_REPORT)


def describe_columns(
    df: DataFrame, numeric: Sequence[str] = (), text: Sequence[str] = ()
) -> DataFrame:
    """count, mean, stddev (sample), min and max per column, all rendered as text.

    ``numeric`` columns get all five; ``text`` columns get count, min and max (by code point)
    and a null mean and stddev. One aggregation pass computes everything; ``stack`` turns the
    single row into the five summary rows.
    """
    aggs = []
    for c in numeric:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    for c in text:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.lit(None).cast("string").alias(f"{c}__mean"),
            F.lit(None).cast("string").alias(f"{c}__stddev"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
        ]
    order = list(text) + list(numeric)
    ordered = [c for c in df.columns if c in order]
    one = df.agg(*aggs)
    stats = ["count", "mean", "stddev", "min", "max"]
    return one.select(F.inline(F.array(*[
        F.struct(
            F.lit(s).alias("summary"),
            *[F.col(f"{c}__{s}").cast("string").alias(c) for c in ordered],
        )
        for s in stats
    ])))


def preview(df: DataFrame, n: int = 20, truncate: bool = True, width: int = 20) -> DataFrame:
    """The first ``n`` rows (any ``n`` rows; all when fewer), every column rendered as text.

    With ``truncate``, a value longer than ``width`` code points is cut to ``width - 3`` plus
    ``...``. Null stays null.
    """
    render = (lambda c: display_text(F.col(c), width)) if truncate else (
        lambda c: F.col(c).cast("string")
    )
    return df.limit(n).select(*[render(c).alias(c) for c in df.columns])
