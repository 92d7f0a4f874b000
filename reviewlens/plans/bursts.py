"""Days on which a business suddenly got far more reviews than usual."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewlens.plans.reviews import valid_date

BURSTS = "array<struct<first: int, last: int, surplus: double>>"


def best_stretch(days: list[int], counts: list[int], start: int, end: int, scale: int, cost: int) -> tuple[int, int, int]:
    """The stretch of days with the highest surplus among entries ``start`` to ``end - 1``, as
    (surplus, first entry, last entry). A review counts ``scale`` and a day costs ``cost``, both
    whole numbers. Ties go to the earlier first day, then the earlier last."""
    best, total, first = None, 0, start
    for k in range(start, end):
        if k > start:
            total -= (days[k] - days[k - 1] - 1) * cost
        if k == start or total < 0:  # days without reviews are never worth a start
            total, first = 0, k
        total += counts[k] * scale - cost
        if best is None or total > best[0]:
            best = (total, first, k)
    return best


def bursts_of(days: list[int], counts: list[int], factor: int, min_surplus: int) -> list[tuple[int, int, float]]:
    """All bursts of a business as (first day, last day, surplus), by ``days`` with reviews and
    their ``counts``. Surpluses are compared as whole numbers: multiples of one day's share."""
    length = days[-1] - days[0] + 1
    found, open_ = [], [(0, len(days))]
    while open_:
        start, end = open_.pop()
        if start == end:
            continue
        surplus, first, last = best_stretch(days, counts, start, end, length, factor * sum(counts))
        if surplus >= min_surplus * length:
            found.append((days[first], days[last], surplus / length))
            open_ += [(start, first), (last + 1, end)]
    return sorted(found)


def review_bursts(reviews: DataFrame, factor: int = 3, min_surplus: int = 3) -> DataFrame:
    """``(business_id, first_day, last_day, reviews, surplus, mean_stars, other_stars)`` for each
    burst of reviews. ``reviews`` without a real ``date`` do not count.

    A business's usual rate is its reviews divided by the days from the first to the last. The
    surplus of a stretch of days is what it has above ``factor`` times that rate. The stretch
    with the highest surplus is a burst if that is at least ``min_surplus``; the days before and
    after it are then searched likewise.

    Only the daily counts of a business meet in one task, however many reviews it has.
    """
    dated = reviews.select("business_id", "stars", F.unix_date(F.substring(valid_date("date"), 1, 10).cast("date")).alias("day"))
    daily = dated.where(F.col("day").isNotNull()).groupBy("business_id", "day").agg(
        F.count("*").alias("n"), F.sum("stars").alias("stars")
    )
    days = daily.groupBy("business_id").agg(F.array_sort(F.collect_list(F.struct("day", "n", "stars"))).alias("days"))

    @F.arrow_udf(BURSTS)
    def search(days: pa.Array, counts: pa.Array) -> pa.Array:
        found = [bursts_of(d, n, factor, min_surplus) for d, n in zip(days.to_pylist(), counts.to_pylist())]
        kind = pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32()), ("surplus", pa.float64())]))
        return pa.array([[dict(zip(("first", "last", "surplus"), burst)) for burst in rows] for rows in found], kind)

    bursts = days.select("business_id", "days", F.explode(search("days.day", "days.n")).alias("burst"))

    def total(field: str, inside: bool):
        chosen = F.filter("days", lambda d: d["day"].between(F.col("burst.first"), F.col("burst.last"))) if inside else F.col("days")
        return F.aggregate(chosen, F.lit(0.0), lambda sum_, d: sum_ + d[field])

    summed = bursts.select("business_id", "burst", *[
        total(field, inside).alias(name)
        for name, field, inside in (("n", "n", True), ("s", "stars", True), ("all_n", "n", False), ("all_s", "stars", False))
    ])
    others = F.col("all_n") - F.col("n")
    return summed.select(
        "business_id", F.date_from_unix_date("burst.first").alias("first_day"), F.date_from_unix_date("burst.last").alias("last_day"),
        F.col("n").cast("bigint").alias("reviews"), "burst.surplus", (F.col("s") / F.col("n")).alias("mean_stars"),
        F.when(others > 0, (F.col("all_s") - F.col("s")) / others).alias("other_stars"),
    )
