"""Reusable DataFrame operators: ranking, de-duplication, joins and profiling."""

from reviewlens.operators.dedupe import first_per_key
from reviewlens.operators.joins import splittable_join
from reviewlens.operators.profiling import describe_columns, preview, schema_report
from reviewlens.operators.ranking import top_k

__all__ = [
    "describe_columns", "first_per_key", "preview", "schema_report", "splittable_join", "top_k",
]
