"""Texts within a few edits of each other, found without comparing all of them.

An edit inserts, deletes or replaces a character. If a text is cut into one part more than there
are edits, one part must be unchanged and stand at most as many characters off its place. So a
text asks for its own pieces at these places, and is compared only with texts that have one there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_EDITS = 2


def _part_start(length: Column, part: Column | int, parts: Column) -> Column:
    return F.floor(length * part / parts).cast("int")


def _parts(texts: DataFrame) -> DataFrame:
    """Every ``text`` under each of its parts: ``(parts, length, part, piece, text)``."""
    cut = texts.withColumn("length", F.char_length("text")).withColumn(
        "parts", F.explode(F.sequence(F.lit(1), F.lit(MOST_EDITS + 1)))
    ).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    start = _part_start(F.col("length"), F.col("part"), F.col("parts"))
    size = _part_start(F.col("length"), F.col("part") + 1, F.col("parts")) - start
    return cut.select("parts", "length", "part", F.substring("text", start + 1, size).alias("piece"), "text")


def _asked(wanted: DataFrame, characters_per_edit: int) -> DataFrame:
    """Every ``wanted`` text with the pieces that a near text can have: ``(parts, length, part,
    piece, wanted, allowed)``."""
    size = F.char_length("wanted")
    edits = F.least(F.lit(MOST_EDITS), F.floor(size / characters_per_edit)).cast("int")
    asked = wanted.withColumn("allowed", edits).withColumn("parts", F.col("allowed") + 1)
    asked = asked.withColumn("length", F.explode(F.sequence(F.greatest(size - F.col("allowed"), F.lit(0)), size + F.col("allowed"))))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("allowed"))))
    asked = asked.withColumn("off", F.explode(F.sequence(-F.col("allowed"), F.col("allowed"))))
    start = _part_start(F.col("length"), F.col("part"), F.col("parts"))
    length = _part_start(F.col("length"), F.col("part") + 1, F.col("parts")) - start
    place = start + F.col("off")
    return asked.where(place >= 0).select(
        "parts", "length", "part", F.substring("wanted", place + 1, length).alias("piece"), "wanted", "allowed"
    ).distinct()


def near_texts(wanted: DataFrame, texts: DataFrame, characters_per_edit: int) -> DataFrame:
    """``(wanted, text, edits)``: for each distinct ``wanted`` text all ``texts`` (``text``) that
    at most ``MOST_EDITS`` edits lead to, and at most one for each ``characters_per_edit``
    characters of the wanted text."""
    asked = _asked(wanted.distinct(), characters_per_edit)
    met = asked.join(_parts(texts.distinct()), ["parts", "length", "part", "piece"])
    pairs = met.select("wanted", "text", "allowed").distinct().withColumn("edits", F.levenshtein("wanted", "text"))
    return pairs.where(F.col("edits") <= F.col("allowed")).drop("allowed")
