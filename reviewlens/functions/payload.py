"""Parsing the chat service's reply payload, kept as JSON text in the dialog log."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reviewlens.schemas import GENERIC_ITEM, PAYLOAD

# Spark's reader takes these departures from JSON unless told otherwise.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parsed_output(payload: Column | str) -> Column:
    """The ``output`` object of a payload as a struct, or null when the payload is null, is
    not valid JSON, is not an object, or has no object under ``output``."""
    c = F.col(payload) if isinstance(payload, str) else payload
    # As the only element of an array, the text must be one JSON value and nothing more.
    parsed = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(PAYLOAD), STRICT_JSON)
    return F.when(F.size(parsed) == 1, F.get(parsed, F.lit(0))["output"])


def generic_items(output: Column) -> Column:
    """``output.generic`` as an array of parsed items (``response_type``, ``text``); an item
    that is not an object parses to a struct of nulls. Empty when missing."""
    raw = F.coalesce(output["generic"], F.array().cast("array<string>"))
    return F.transform(raw, lambda item: F.from_json(item, GENERIC_ITEM))


def intent_names(output: Column) -> Column:
    """``output.intents[].intent`` in order; empty when missing."""
    raw = F.coalesce(output["intents"], F.array().cast("array<struct<intent:string>>"))
    return F.transform(raw, lambda i: i["intent"])


def text_items(items: Column) -> Column:
    """Texts of the items whose ``response_type`` is ``text``, in item order."""
    return F.transform(
        F.filter(items, lambda i: F.coalesce(i["response_type"] == "text", F.lit(False))),
        lambda i: i["text"],
    )
