"""JSON helpers over text columns.

``from_json`` in its permissive mode gives most of the semantics the event tables need:
a payload that is not a JSON object yields nulls in every field, a field of the wrong JSON
type is nulled on its own (a number sent as text is null in a double field, ``4.0`` is null
in an int field), and extra fields are ignored. One ``from_json`` per row feeds all fields.
On its own the parser stops at the object's end, so each text is parsed as the first item of
an array with an item of its own behind it: a text that isn't exactly one value then leaves
the array malformed or with another number of items.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

# Field of the item that follows a parsed text.
END = "end_of_text"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_object(text: Column | str, schema: StructType) -> Column:
    """Parse JSON object text into a struct of ``schema``; nulls for anything else.

    Numbers must be JSON numbers: the text "NaN" is none.
    """
    shape = ArrayType(StructType([*schema.fields, StructField(END, BooleanType())]))
    enclosed = F.concat(F.lit("["), _col(text), F.lit(f',{{"{END}":true}}]'))
    items = F.from_json(enclosed, shape, {"allowNonNumericNumbers": "false"})
    return F.when((F.size(items) == 2) & items[1][END], items[0]).dropFields(END)


def is_json_object(text: Column | str) -> Column:
    """True when the text is a well-formed JSON object, false otherwise (null text too)."""
    enclosed = F.concat(F.lit('{"value":'), _col(text), F.lit(',"end":0}'))
    whole = F.json_object_keys(enclosed) == F.array(F.lit("value"), F.lit("end"))
    return F.coalesce(F.json_object_keys(_col(text)).isNotNull() & whole, F.lit(False))


def json_fields(text: Column | str) -> Column:
    """The top-level fields of a JSON object as a map of variants, which keep JSON types."""
    return F.from_json(_col(text), "map<string,variant>")


def json_string_field(text: Column | str, field: str) -> Column:
    """True when the object in ``text`` holds ``field`` as a JSON string.

    Uses the variant parser, which keeps JSON types, so a number or an object under the
    key is told apart from a string.
    """
    v = F.try_parse_json(_col(text))
    return F.coalesce(
        F.schema_of_variant(F.try_variant_get(v, f"$.{field}", "variant")) == F.lit("STRING"),
        F.lit(False))
