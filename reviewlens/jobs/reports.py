"""Small reports that jobs leave beside their result."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from reviewlens.session import fresh_path

log = logging.getLogger("reviewlens")


def reported(report: DataFrame, name: str) -> DataFrame:
    """Writes a report of a few rows as JSON lines under the shared folder and logs each row."""
    path = fresh_path(report.sparkSession, "reports", name)
    report.coalesce(1).write.json(path)
    written = report.sparkSession.read.schema(report.schema).json(path)
    for row in written.collect():
        log.info("%s: %s (%s)", name, row.asDict(), path)
    return written
