"""Column expressions shared by the jobs; all are built-in Spark functions (no Python UDFs)."""
from reviewlens.functions.payload import generic_items, intent_names, parsed_output, text_items
from reviewlens.functions.text import contains_text, display_text, split_tags, strip_ws

__all__ = [
    "contains_text",
    "display_text",
    "generic_items",
    "intent_names",
    "parsed_output",
    "split_tags",
    "strip_ws",
    "text_items",
]
