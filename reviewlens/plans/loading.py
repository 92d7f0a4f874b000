"""Loading raw feeds into clean tables.

Each load validates rows, sends invalid ones to a quarantine table with the first reason
that fails, collapses repeated rows or keys, and writes Parquet tables under a target
folder. Tables are written in overwrite mode, so running a load again on the same input
replaces its tables with the same rows instead of appending to them.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewlens.functions.payload import text_items
from reviewlens.plans.dialog import caller_dimension, first_deliveries, with_output
from reviewlens.schemas import BUSINESS, REVIEW, TIP, USERS


@dataclass
class Loaded:
    """Tables written by a load, read back from storage."""

    table: DataFrame
    quarantine: DataFrame | None = None
    side: dict[str, DataFrame] = field(default_factory=dict)


def _first_failure(checks: list[tuple[Column, str]]) -> Column:
    """Reason of the first failing check, or null when all pass."""
    reason = None
    for failed, name in reversed(checks):
        reason = F.when(failed, F.lit(name)) if reason is None else F.when(
            failed, F.lit(name)
        ).otherwise(reason)
    return reason


def _write(df: DataFrame, path: str, mode: str) -> DataFrame:
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _split_valid(raw: DataFrame, checks: list[tuple[Column, str]]):
    tagged = raw.withColumn("reason", _first_failure(checks))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    invalid = tagged.where(F.col("reason").isNotNull())
    return valid, invalid


def _one_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: the smallest record by all other columns (a stable choice)."""
    others = [c for c in df.columns if c != key]
    best = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_r"))
    return best.select(key, *[F.col("_r")[c].alias(c) for c in others])


def load_reviews(raw: DataFrame, target: str, mode: str = "overwrite") -> Loaded:
    """Clean review table: valid rows (ids and stars present, 1 <= stars <= 5), one per
    review id, the nine columns unchanged; rows that share an id are copies. Quarantine reasons, first failing: null_review_id,
    null_user_id, null_business_id, null_stars, stars_out_of_range."""
    raw = raw.select(*REVIEW.fieldNames())
    checks = [
        (F.col("review_id").isNull(), "null_review_id"),
        (F.col("user_id").isNull(), "null_user_id"),
        (F.col("business_id").isNull(), "null_business_id"),
        (F.col("stars").isNull(), "null_stars"),
        (~F.col("stars").between(1.0, 5.0), "stars_out_of_range"),
    ]
    valid, invalid = _split_valid(raw, checks)
    table = _write(valid.distinct(), f"{target}/review", mode)
    quarantine = _write(invalid, f"{target}/review_quarantine", mode)
    return Loaded(table, quarantine)


def load_businesses(raw: DataFrame, target: str, mode: str = "overwrite") -> Loaded:
    """Business table: valid rows (id and name present), one per business id, nesting of
    ``attributes`` and ``hours`` kept. Ids whose records differ are listed in the side table
    ``conflicts`` with their number of distinct records."""
    raw = raw.select(*BUSINESS.fieldNames())
    checks = [
        (F.col("business_id").isNull(), "null_business_id"),
        (F.col("name").isNull(), "null_name"),
    ]
    valid, invalid = _split_valid(raw, checks)
    table = _write(_one_per_key(valid, "business_id"), f"{target}/business", mode)
    quarantine = _write(invalid, f"{target}/business_quarantine", mode)
    variants = valid.distinct().groupBy("business_id").agg(F.count("*").alias("variants"))
    conflicts = _write(
        variants.where(F.col("variants") >= 2), f"{target}/business_conflicts", mode
    )
    return Loaded(table, quarantine, {"conflicts": conflicts})


def load_tips(raw: DataFrame, target: str, mode: str = "overwrite") -> Loaded:
    """Tip table: valid rows (business id present, compliments null or at least 0), each
    distinct row once. Quarantine reasons: null_business_id, negative_compliments."""
    raw = raw.select(*TIP.fieldNames())
    checks = [
        (F.col("business_id").isNull(), "null_business_id"),
        (F.col("compliment_count") < 0, "negative_compliments"),
    ]
    valid, invalid = _split_valid(raw, checks)
    table = _write(valid.distinct(), f"{target}/tip", mode)
    quarantine = _write(invalid, f"{target}/tip_quarantine", mode)
    return Loaded(table, quarantine)


def load_users(raw: DataFrame, target: str, mode: str = "overwrite") -> Loaded:
    """User table: one row per non-null user id. Quarantine reason: null_user_id."""
    raw = raw.select(*USERS.fieldNames())
    valid, invalid = _split_valid(raw, [(F.col("user_id").isNull(), "null_user_id")])
    table = _write(_one_per_key(valid, "user_id"), f"{target}/users", mode)
    quarantine = _write(invalid, f"{target}/users_quarantine", mode)
    return Loaded(table, quarantine)


def load_caller_directory(raw: DataFrame, target: str, mode: str = "overwrite") -> Loaded:
    """Caller dimension: one entry per phone, exactly as written (see ``caller_dimension``).
    Quarantine reason: null_phone."""
    valid, invalid = _split_valid(raw, [(F.col("phone").isNull(), "null_phone")])
    table = _write(caller_dimension(valid), f"{target}/caller_directory", mode)
    return Loaded(table, _write(invalid, f"{target}/caller_directory_quarantine", mode))


def parsed_turns(raw: DataFrame) -> DataFrame:
    """One row per turn id with its earliest delivery, the number of deliveries and the
    parsed payload: ``valid``, ``generic_texts`` and ``intents``."""
    first = with_output(first_deliveries(raw))
    return first.select(
        "turn_id", "ts", "received_at", "from_number", "to_number", "speech", "valid",
        text_items(F.col("items")).alias("generic_texts"), "intents", "deliveries",
    )


def load_dialog_turns(raw: DataFrame, target: str, mode: str = "overwrite") -> Loaded:
    """Parsed turn table (see ``parsed_turns``); turns whose payload does not parse are kept
    with ``valid`` false and also copied, with their raw payload, to the quarantine."""
    table = _write(parsed_turns(raw), f"{target}/dialog_turn", mode)
    bad = first_deliveries(raw).join(table.where(~F.col("valid")).select("turn_id"), "turn_id")
    quarantine = _write(
        bad.withColumn("reason", F.lit("invalid_payload")), f"{target}/dialog_turn_quarantine", mode
    )
    return Loaded(table, quarantine)


LOADS = {
    "business": load_businesses,
    "users": load_users,
    "review": load_reviews,
    "tip": load_tips,
    "caller_directory": load_caller_directory,
    "dialog_turn": load_dialog_turns,
}


def _unmatched(rows: DataFrame, business: DataFrame, users: DataFrame) -> int:
    """Rows whose business or user id is present but in neither table."""
    ids = rows.select("business_id", "user_id")
    found = ids.join(business.select("business_id", F.lit(True).alias("_b")), "business_id", "left").join(
        users.select("user_id", F.lit(True).alias("_u")), "user_id", "left"
    )
    no_business = F.col("business_id").isNotNull() & F.col("_b").isNull()
    no_user = F.col("user_id").isNotNull() & F.col("_u").isNull()
    return found.where(no_business | no_user).count()


def refresh_tables(feeds: dict[str, DataFrame], target: str, mode: str = "overwrite") -> DataFrame:
    """Loads all six feeds into clean tables under ``target`` and accounts for every row:
    ``(feed, delivered, written, rejected, repeated, unmatched)``.

    Rejected rows are in quarantine; turns with an unusable payload are written all the same.
    Every other row that was not written repeats one that was. ``unmatched`` counts written
    reviews and tips that name a business or a user in none of the written tables.
    """
    loaded = {feed: load(feeds[feed], target, mode) for feed, load in LOADS.items()}
    business, users = loaded["business"].table, loaded["users"].table
    report = []
    for feed, result in loaded.items():
        delivered, written = feeds[feed].count(), result.table.count()
        rejected = 0 if feed == "dialog_turn" else result.quarantine.count()
        unmatched = _unmatched(result.table, business, users) if feed in ("review", "tip") else 0
        report.append((feed, delivered, written, rejected, delivered - written - rejected, unmatched))
    schema = "feed string, delivered bigint, written bigint, rejected bigint, repeated bigint, unmatched bigint"
    return business.sparkSession.createDataFrame(report, schema)
