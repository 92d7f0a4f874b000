"""A table that a stream corrects as later micro-batches arrive."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class CorrectedTable:
    """Rows in buckets, of which a micro-batch rewrites only those it touches.

    ``bucket`` gives the bucket number of a row. Each bucket has two places, 0 and 1. A
    micro-batch reads the one that the batch before left current and writes the other; then a
    small list of the current places, which too has two places by turns, makes its work count.
    So a batch replayed after a failure starts from the same rows again, and the table never
    holds more than two copies of a row, however many batches there were.
    """

    spark: SparkSession
    folder: str
    schema: T.StructType
    bucket: Column

    def _current(self, upto: int | None = None) -> tuple[int, dict[int, int]]:
        """The last finished batch (none after ``upto``) and the place of each of its buckets."""
        try:
            lists = self.spark.read.schema("batch long, places map<long, int>").parquet(f"{self.folder}/current")
        except AnalysisException as error:
            if error.getCondition() == "PATH_NOT_FOUND":  # no batch yet
                return -1, {}
            raise
        found = lists.where(F.col("batch") <= upto) if upto is not None else lists
        row = found.orderBy(F.col("batch").desc()).first()
        return (row["batch"], row["places"]) if row else (-1, {})

    def _rows(self, places: dict[int, int]) -> DataFrame:
        if not places:
            return self.spark.createDataFrame([], self.schema)
        schema = T.StructType([*self.schema, T.StructField("_bucket", T.LongType()), T.StructField("_place", T.IntegerType())])
        chosen = F.lit(False)
        for place in (0, 1):
            buckets = [b for b, p in places.items() if p == place]
            chosen = chosen | ((F.col("_place") == place) & F.col("_bucket").isin(buckets))
        return self.spark.read.schema(schema).parquet(f"{self.folder}/rows").where(chosen).select(*self.schema.names)

    def read(self) -> DataFrame:
        """All current rows."""
        return self._rows(self._current()[1])

    def merge(
        self, batch_id: int, rows: DataFrame, merged: Callable[[DataFrame], DataFrame]
    ) -> tuple[DataFrame, DataFrame]:
        """Put ``rows`` into their buckets: ``merged`` turns the old and new rows of a bucket, in
        one DataFrame, into those to keep. Returns the rows of these buckets before and after."""
        rows = rows.select(*self.schema.names).persist()
        _, places = self._current(batch_id - 1)
        touched = [r[0] for r in rows.select(self.bucket.cast("long")).distinct().collect()]
        before = {b: places[b] for b in touched if b in places}
        after = {b: 1 - places.get(b, 1) for b in touched}
        old = self._rows(before)
        if touched:
            first = [b for b, place in after.items() if place == 0]
            kept = merged(old.unionByName(rows)).withColumn("_bucket", self.bucket.cast("long"))
            placed = kept.withColumn("_place", F.when(F.col("_bucket").isin(first), 0).otherwise(1))
            placed.repartition("_bucket").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(
                "_bucket", "_place"
            ).parquet(f"{self.folder}/rows")
        rows.unpersist()
        now = self.spark.createDataFrame([(batch_id, places | after)], "batch long, places map<long, int>")
        now.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/current/turn={batch_id % 2}")
        return old, self._rows(after)
