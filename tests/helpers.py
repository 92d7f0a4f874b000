"""Comparing Spark results with rows computed another way (DuckDB SQL or plain Python)."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from reviewlens.plans import sql as statements
from reviewlens.schemas import FEEDS

FEED_NAMES = list(FEEDS)


def normalize(value, digits: int = 6):
    """A hashable, engine-neutral form of a value: structs and lists become tuples, floats
    are rounded, timestamps become naive UTC."""
    if value is None:
        return None
    if hasattr(value, "asDict"):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, dict):
        return tuple(normalize(v, digits) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v, digits) for v in value)
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    return value


def spark_rows(df, digits: int = 6):
    return sorted((tuple(normalize(v, digits) for v in r) for r in df.collect()), key=repr)


def duck_rows(data_dir: str, sql: str, digits: int = 6):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEED_NAMES:
        con.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')"
        )
    rows = con.execute(sql).fetchall()
    return sorted((tuple(normalize(v, digits) for v in r) for r in rows), key=repr)


def assert_same_rows(df, data_dir: str, name: str, digits: int = 6):
    got = spark_rows(df, digits)
    want = duck_rows(data_dir, statements.statement(name), digits)
    assert len(got) == len(want), f"{name}: {len(got)} rows, expected {len(want)}"
    assert got == want, f"{name}: first difference " + next(
        (f"{a} != {b}" for a, b in zip(got, want) if a != b), ""
    )


def plan_text(df, mode: str = "formatted") -> str:
    """The physical plan as ``DataFrame.explain`` prints it."""
    import contextlib
    import io

    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()
