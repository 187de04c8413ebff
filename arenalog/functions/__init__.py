"""Column expressions shared by the operators: JSON, time text and hash buckets.

All of them are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from arenalog.functions.hashing import unit_hash
from arenalog.functions.json import (
    is_json_object,
    json_fields,
    json_string_field,
    parse_object,
)
from arenalog.functions.time import (
    iso_instant,
    iso_text,
    text_date,
    text_hour,
    text_second,
)

__all__ = [
    "is_json_object",
    "iso_instant",
    "iso_text",
    "json_fields",
    "json_string_field",
    "parse_object",
    "text_date",
    "text_hour",
    "text_second",
    "unit_hash",
]
