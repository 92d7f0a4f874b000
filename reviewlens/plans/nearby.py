"""Open businesses near closed ones.

Places lie on the unit sphere, in a cube that is cut into ever smaller cells: 2**level along each
side. Cells find near places without comparing every pair, and know no date line and no poles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.operators.ranking import top_k
from reviewlens.plans.business import business_tags

EARTH_RADIUS_KM = 6371.0
# The smallest cells are about 200 metres wide.
LEVELS = 16


def located(business: DataFrame) -> DataFrame:
    """Records with a latitude from -90 to 90 and a longitude from -180 to 180."""
    return business.where(
        F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(-180.0, 180.0)
    )


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Great-circle distance of two places given in degrees."""

    def half_sine(a: Column, b: Column) -> Column:
        return F.pow(F.sin(F.radians(a - b) / 2), 2)

    across = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_sine(lon_a, lon_b)
    chord = F.sqrt(half_sine(lat_a, lat_b) + across)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(chord, F.lit(1.0)))


def grid_cell(level: Column) -> list[Column]:
    """The three cell numbers, at ``level``, of the place in ``latitude`` and ``longitude``."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    cells = F.pow(F.lit(2.0), level)
    return [
        F.least(F.floor((axis + 1) / 2 * cells), cells - 1).cast("int").alias(name)
        for name, axis in zip("xyz", (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)))
    ]


def _in_cells(places: DataFrame) -> DataFrame:
    """``places`` once for each level, with ``level``, ``x``, ``y`` and ``z``."""
    levels = places.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS))))
    return levels.select("*", *grid_cell(F.col("level")))


def nearby_alternatives(business: DataFrame, k: int = 3, min_stars: float = 4) -> DataFrame:
    """For each closed business and each of its tags, the ``k`` nearest open businesses with
    that tag rated at least ``min_stars``: ``(business_id, tag, rank, other_business_id,
    distance_km)``, ties by id.

    A business is closed when no record of it is open. Only located records take part; of
    several, the nearest pair counts. No distance is too far.

    The smallest cell around a closed business that holds ``k`` candidates bounds how far the
    ``k`` nearest can be: less than two cell widths. They are therefore in the cell of twice that
    width or in one next to it, and only candidates there are measured.
    """
    cell = ["tag", "level", "x", "y", "z"]
    records = business_tags(located(business).select(
        "business_id", "latitude", "longitude", "is_open", "stars", "categories"
    ))
    place = ["business_id", "tag", "latitude", "longitude"]
    good = (F.col("is_open") == 1) & (F.col("stars") >= min_stars)
    candidates = _in_cells(records.where(good).select(*place).distinct())
    is_open = F.max(F.coalesce(F.col("is_open") == 1, F.lit(False)))
    closed = business.groupBy("business_id").agg(is_open.alias("open")).where(~F.col("open"))
    asking = records.select(*place).distinct().join(closed, "business_id", "left_semi")

    full = candidates.groupBy(*cell).agg(F.count_distinct("business_id").alias("n")).where(F.col("n") >= k)
    finest = _in_cells(asking).join(full, cell, "left").groupBy(*place).agg(
        F.max(F.when(F.col("n").isNotNull(), F.col("level"))).alias("full_level")
    )
    wider = F.greatest(F.coalesce("full_level", F.lit(0)) - 1, F.lit(0))
    around = finest.withColumn("level", wider).select("*", *grid_cell(F.col("level")))
    for axis in "xyz":
        near = F.array(*[F.col(axis) + step for step in (-1, 0, 1)])
        around = around.withColumn(axis, F.explode(near))
    others = candidates.select(
        *cell, F.col("business_id").alias("other_business_id"),
        F.col("latitude").alias("_lat"), F.col("longitude").alias("_lon"),
    )
    distance = distance_km(F.col("latitude"), F.col("longitude"), F.col("_lat"), F.col("_lon"))
    measured = around.join(others, cell).groupBy("business_id", "tag", "other_business_id").agg(
        F.min(distance).alias("distance_km")
    )
    order = [F.col("distance_km").asc(), F.col("other_business_id").asc()]
    ranked = top_k(measured, order, k, partition_by=["business_id", "tag"])
    return ranked.select("business_id", "tag", "rank", "other_business_id", "distance_km")
