"""How the businesses that the assistant recommended were rated before and since."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reviewlens.operators.joins import splittable_join
from reviewlens.plans.dialog import category_pieces, has_category, ranked_groups, rated_groups, with_first_piece
from reviewlens.plans.reviews import valid_date
from reviewlens.session import shared_dir

GROUP = ["city", "categories", "name", "stars", "hours"]
DAY_MICROS = 86_400_000_000


def totals_before(moments: DataFrame, reviews: DataFrame) -> DataFrame:
    """``moments`` (``group``, ``at``: microseconds) with ``before`` and ``stars_before``, the
    number of the group's ``reviews`` (``group``, ``at``, ``stars``) up to then and their sum of
    stars, and with ``reviews`` and ``all_stars`` for all times.

    Reviews are added up for each day, then over the days before, and within the day itself. So
    neither a group with very many reviews nor one that is recommended all the time is ordered in
    one task.
    """
    day = F.floor(F.col("at") / DAY_MICROS)
    moment = ["group", "at"]
    changes = reviews.groupBy(*moment).agg(F.count("*").alias("n"), F.sum("stars").alias("s"), F.lit(False).alias("asked"))
    asked = moments.select(*moment).distinct().select(*moment, F.lit(0).cast("bigint"), F.lit(0.0), F.lit(True))
    line = changes.union(asked).withColumn("day", day)
    days = line.groupBy("group", "day").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
    whole = Window.partitionBy("group")
    earlier = whole.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    offsets = days.select(
        "group", "day",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_off") for c in "ns"],
        *[F.sum(c).over(whole).alias(f"{c}_all") for c in "ns"],
    )
    upto = Window.partitionBy("group", "day").orderBy("at").rangeBetween(Window.unboundedPreceding, 0)
    within = line.select("*", *[F.sum(c).over(upto).alias(f"{c}_in") for c in "ns"]).where("asked")
    totals = within.join(offsets, ["group", "day"]).select(
        *moment, (F.col("n_off") + F.col("n_in")).alias("before"), (F.col("s_off") + F.col("s_in")).alias("stars_before"),
        F.col("n_all").alias("reviews"), F.col("s_all").alias("all_stars"),
    )
    return splittable_join(moments, totals, moment)


def ratings_when_recommended(
    requests: DataFrame, business: DataFrame, reviews: DataFrame, k: int = 3, min_stars: float = 4
) -> DataFrame:
    """One row for each name that answers a search request: ``(turn_id, item_pos, rank, name,
    told_at, reviews_before, stars_before, reviews_since, stars_since)``.

    A name stands for a group of listings; all reviews of its businesses count, those dated up to
    ``told_at`` as before. ``reviews`` have a ``date`` text in UTC; those without a real date are
    left out. A mean without reviews is null. Malformed requests and those without a match give
    no rows.
    """
    shared_dir(requests.sparkSession)
    requests = requests.where(~F.col("malformed")).select("turn_id", "item_pos", "ts", "city", "category").checkpoint()
    wanted = requests.select("city", "category").distinct()
    listed = business.join(wanted.select("city").distinct(), "city", "left_semi")
    groups = rated_groups(listed, k, min_stars)
    ranked = ranked_groups(groups, category_pieces(groups), with_first_piece(wanted), k, has_category())
    # Null hours and hours without a time are different groups; as text they stay so.
    key = F.sha2(F.to_json(F.struct(*GROUP), {"ignoreNullFields": "false"}), 256).alias("group")
    best = ranked.select("city", "category", "rank", "name", key).checkpoint()
    members = business.select("business_id", key).join(best.select("group").distinct(), "group", "left_semi").distinct()
    at = F.unix_micros(F.to_timestamp(F.concat(valid_date("date"), F.lit("+00:00")), "yyyy-MM-dd HH:mm:ssxxx"))
    dated = reviews.select("business_id", "stars", at.alias("at")).where(F.col("at").isNotNull())
    grouped = dated.join(members, "business_id").select("group", "at", "stars")
    told = splittable_join(requests, best.groupBy("city", "category").agg(
        F.collect_list(F.struct("rank", "name", "group")).alias("best")
    ), ["city", "category"])
    told = told.select("turn_id", "item_pos", F.col("ts").alias("told_at"), F.unix_micros("ts").alias("at"), F.inline("best"))
    since = F.col("reviews") - F.col("before")
    return totals_before(told, grouped).select(
        "turn_id", "item_pos", "rank", "name", "told_at",
        F.col("before").alias("reviews_before"),
        F.when(F.col("before") > 0, F.col("stars_before") / F.col("before")).alias("stars_before"),
        since.alias("reviews_since"),
        F.when(since > 0, (F.col("all_stars") - F.col("stars_before")) / since).alias("stars_since"),
    )
