"""Column expressions for text: white-space stripping, tags, literal matching, display."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, as Python's str.strip() removes it: the Unicode White_Space characters
# plus the information separators U+001C to U+001F. Spark's trim() removes only spaces.
_WS = r"[\s\x{1C}-\x{1F}]"
_STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(col: Column | str) -> Column:
    """Remove leading and trailing white space (tabs, newlines and other Unicode space)."""
    return F.regexp_replace(F.col(col) if isinstance(col, str) else col, _STRIP_PATTERN, "")


def split_tags(col: Column | str) -> Column:
    """Split a comma-separated categories string into stripped, non-empty tags; case is kept.

    A null string gives a null array, which ``explode`` turns into no rows.
    """
    c = F.col(col) if isinstance(col, str) else col
    tags = F.transform(F.split(c, ",", -1), lambda t: strip_ws(t))
    return F.filter(tags, lambda t: t != F.lit(""))


def contains_text(col: Column | str, text: Column | str) -> Column:
    """Literal, case-sensitive substring test; ``%``, ``_`` and backslash are ordinary.

    ``text`` is a literal string or a column. A null on either side is never a match.
    """
    c = F.col(col) if isinstance(col, str) else col
    t = F.lit(text) if isinstance(text, str) else text
    return F.coalesce(F.contains(c, t), F.lit(False))


def _escaped_pattern(pattern: Column) -> Column:
    """``pattern`` with every backslash that escapes nothing doubled."""
    return F.regexp_replace(pattern, r"(\\[%_\\])|(\\)", "$1$2$2")


def matches_pattern(text: Column, pattern: Column) -> Column:
    """Whether some part of ``text`` matches ``pattern``: '%' stands for any characters, '_'
    for any one, and a backslash before '%', '_' or a backslash makes that character ordinary.
    All else is literal and case-sensitive. A null on either side is never a match."""
    anywhere = F.concat(F.lit("%"), _escaped_pattern(pattern), F.lit("%"))
    return F.coalesce(F.like(text, anywhere, F.lit("\\")), F.lit(False))


def pattern_start(pattern: Column, length: int) -> Column:
    """Up to ``length`` characters that stand together in every text that ``pattern`` matches:
    the start of its first literal run, or '' when it has none."""
    run = F.regexp_extract(_escaped_pattern(pattern), rf"(?s)(?:\\.|[^%_\\]){{1,{length}}}", 0)
    return F.regexp_replace(run, r"(?s)\\(.)", "$1")


def display_text(col: Column | str, width: int = 20) -> Column:
    """Render a value as text; longer than ``width`` code points becomes its first
    ``width - 3`` followed by ``...``. Null stays null."""
    c = (F.col(col) if isinstance(col, str) else col).cast("string")
    return F.when(
        F.char_length(c) > width, F.concat(F.substring(c, 1, width - 3), F.lit("..."))
    ).otherwise(c)
