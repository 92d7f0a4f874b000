"""Loads and exports over a folder of feeds; outputs go to new folders under the shared
folder, and the returned tables are read back from what was written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewlens.plans import exports as E
from reviewlens.plans import loading as L
from reviewlens.session import fresh_path
from reviewlens.sources.tables import read_table


def load_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean review table, one row per review, invalid rows quarantined."""
    raw = read_table(spark, data_dir, "review")
    return L.load_reviews(raw, fresh_path(spark, "load")).table


def load_businesses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business table, one row per id, invalid rows quarantined, conflicts listed."""
    raw = read_table(spark, data_dir, "business")
    return L.load_businesses(raw, fresh_path(spark, "load")).table


def load_tips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean tip table without repeated rows, invalid rows quarantined."""
    raw = read_table(spark, data_dir, "tip")
    return L.load_tips(raw, fresh_path(spark, "load")).table


def load_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """User table, one row per user id, rows without id quarantined."""
    raw = read_table(spark, data_dir, "users")
    return L.load_users(raw, fresh_path(spark, "load")).table


def load_caller_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Caller dimension, one entry per phone number."""
    raw = read_table(spark, data_dir, "caller_directory")
    return L.load_caller_directory(raw, fresh_path(spark, "load")).table


def load_dialog_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed turn table, one row per turn, unparsable payloads quarantined."""
    raw = read_table(spark, data_dir, "dialog_turn")
    return L.load_dialog_turns(raw, fresh_path(spark, "load")).table


def refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All six feeds loaded and checked against each other, with a count of every row's fate."""
    feeds = {feed: read_table(spark, data_dir, feed) for feed in L.LOADS}
    return L.refresh_tables(feeds, fresh_path(spark, "load"))


def export_state_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arizona businesses joined with their reviews, saved as JSON lines and read back."""
    return E.export_state_reviews(
        read_table(spark, data_dir, "business"),
        read_table(spark, data_dir, "review"),
        fresh_path(spark, "export", "state_reviews"),
    )


def export_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Business ids and names saved as JSON lines and read back."""
    return E.export_business_names(
        read_table(spark, data_dir, "business"), fresh_path(spark, "export", "business_names")
    )


def shrink_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """200-row extracts of reviews, users and businesses saved as JSON lines."""
    return E.shrink_datasets(
        read_table(spark, data_dir, "review"),
        read_table(spark, data_dir, "users"),
        read_table(spark, data_dir, "business"),
        fresh_path(spark, "export", "extracts"),
    )
