"""SQL statements that state what some queries return, over tables registered under their
feed names. They serve as independent checks of the DataFrame plans (run on DuckDB in tests).
"""

from __future__ import annotations

from importlib import resources


def statement(name: str) -> str:
    """The SQL text stored as ``<name>.sql`` beside this module."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


# First-line marks of statements whose rows cannot be compared as flat exact values: computed
# doubles match only within a rounding tolerance, and nested columns need flattening.
INEXACT_MARKS = ("-- tolerance:", "-- nested:")


def available(exact_only: bool = False) -> list[str]:
    """Names of all stored statements. With ``exact_only``, leave out those marked in their
    first line as holding computed doubles or nested columns."""
    names = sorted(
        p.name[: -len(".sql")]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql")
    )
    if exact_only:
        names = [n for n in names if not statement(n).startswith(INEXACT_MARKS)]
    return names
