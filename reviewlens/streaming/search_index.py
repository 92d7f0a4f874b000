"""The listings prepared for searches, so that a micro-batch reads only what it asks for."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.plans.dialog import category_pieces, has_category, ranked_names, rated_groups, with_first_piece
from reviewlens.schemas import BUSINESS

PARTS = 64
PART, COUNT = T.StructField("part", T.IntegerType()), T.StructField("count", T.LongType())
GROUPS = T.StructType([*(BUSINESS[c] for c in ("city", "categories", "name", "stars", "hours")), COUNT, PART])
PIECES = T.StructType([BUSINESS["city"], T.StructField("piece", T.StringType()), BUSINESS["categories"], PART])


def _part(*columns: str) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(PARTS)).cast("int")


@dataclass(frozen=True)
class SearchIndex:
    """The best groups of each city and categories string, in parts by city, and the strings
    under each of their short pieces of text, in parts by city and piece."""

    spark: SparkSession
    folder: str
    k: int

    @classmethod
    def build(cls, business: DataFrame, folder: str, k: int = 3, min_stars: float = 4) -> SearchIndex:
        """Write the index of ``business`` to the new folder ``folder``, for searches of up to
        ``k`` names rated at least ``min_stars``."""
        groups = rated_groups(business, k, min_stars).withColumn("part", _part("city"))
        groups.repartition("part").sortWithinPartitions("part", "city").write.partitionBy("part").parquet(f"{folder}/groups")
        groups = business.sparkSession.read.schema(GROUPS).parquet(f"{folder}/groups")
        pieces = category_pieces(groups).withColumn("part", _part("city", "piece"))
        pieces.repartition("part").sortWithinPartitions("part", "city", "piece").write.partitionBy("part").parquet(f"{folder}/pieces")
        return cls(business.sparkSession, folder, k)

    def _read(self, name: str, wanted: DataFrame, part: Column, schema: T.StructType) -> DataFrame:
        """The parts of a table that ``wanted`` needs, of at most PARTS."""
        parts = [row[0] for row in wanted.select(part).distinct().collect()]
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}").where(F.col("part").isin(parts)).drop("part")

    def best_names(self, wanted: DataFrame) -> DataFrame:
        """``(city, category, names)`` for the wanted ``(city, category)`` that match."""
        wanted = with_first_piece(wanted)
        groups = self._read("groups", wanted, _part("city"), GROUPS)
        pieces = self._read("pieces", wanted, _part("city", "piece"), PIECES)
        return ranked_names(groups, pieces, wanted, self.k, has_category())
