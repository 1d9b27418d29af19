"""Lenient and strict JSON parsing, and JSON serialization.

Spark's JSON parsers stop after the first value and ignore trailing content. Both parsers here
therefore wrap the text in an array that ends with a sentinel and check that the sentinel was parsed.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

_UTC = {"timeZone": "UTC"}
# Randomized so that a payload cannot bypass validation by spoofing the sentinel.
_SENTINEL_KEY = f"end_{secrets.token_hex(8)}"
# Spark also parses these strings as numbers, but we accept only "Infinity", "-Infinity" and "NaN".
_OTHER_INFINITIES = ("+INF", "-INF", "+Infinity")

# Maps the prefix of each variant type that JSON parsing can produce to its JSON type name.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "ARR": "array",
    "OBJ": "object",
}


def utf8_text(data: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return F.try_validate_utf8(data.cast("string"))


def parse_leniently(text: Column, schema: StructType) -> Column:
    """Parse JSON text for use with :func:`is_single_json_value` and :func:`lenient_field`.

    Unknown keys are ignored. A missing or mistyped field becomes null without affecting other fields.
    """
    return F.from_json(
        _wrap_with_sentinel(text),
        ArrayType(StructType([*schema]).add(_SENTINEL_KEY, "boolean")),
        _UTC,
    )


def is_single_json_value(document: Column) -> Column:
    """Check whether a leniently parsed document contained exactly one JSON value."""
    return F.get(document, 1)[_SENTINEL_KEY].isNotNull()


def lenient_field(document: Column, text: Column, field: StructField) -> Column:
    """Extract a top-level field from ``document``, the leniently parsed form of ``text``."""
    value = F.get(document, 0)[field.name]
    if not isinstance(field.dataType, DoubleType):
        return value
    # Only infinite values require parsing the text again, and they are rare.
    raw_value = F.when(
        F.abs(value) == float("inf"), F.get_json_object(text, f"$['{field.name}']")
    )
    return F.when(raw_value.isin(*_OTHER_INFINITIES), F.lit(None)).otherwise(value)


def parse_strictly(text: Column) -> Column:
    """Parse JSON text into a variant for use with :func:`is_json` and :func:`object_entries`."""
    return F.try_parse_json(_wrap_with_sentinel(text))


def is_json(document: Column) -> Column:
    """Whether the text was exactly one JSON value: no single quotes, bare NaN or trailing text."""
    return F.try_variant_get(document, f"$[1].{_SENTINEL_KEY}", "variant").isNotNull()


def object_entries(document: Column) -> Column:
    """Return a map of a JSON object's top-level keys to variant values, or null for any other input."""
    return F.when(
        is_json(document), F.try_variant_get(document, "$[0]", "map<string,variant>")
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type name of a variant."""
    type_names = F.map_from_arrays(
        F.lit(list(_JSON_TYPES)), F.lit(list(_JSON_TYPES.values()))
    )
    return type_names[_type_prefix(value)]


def has_json_type(value: Column, type_name: str) -> Column:
    """Check whether a variant has the given JSON type."""
    return _type_prefix(value).isin(
        [prefix for prefix, json_name in _JSON_TYPES.items() if json_name == type_name]
    )


def is_whole_number(value: Column) -> Column:
    """Check whether a variant is a number with no fractional part.

    The check is exact for up to 38 digits. Longer numbers and numbers with an exponent are parsed as doubles.
    """
    dtype = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    return (
        (dtype == "BIGINT")
        | dtype.like("DECIMAL(%,0)")
        | ((dtype == "DOUBLE") & (number == F.rint(number)))
    )


def to_json_bytes(*fields: Column | str) -> Column:
    """Serialize fields as a UTF-8 JSON object, omitting nulls. Timestamps are ISO 8601, truncated to milliseconds."""
    return F.to_json(F.struct(*fields), {**_UTC, "ignoreNullFields": "true"}).cast(
        "binary"
    )


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(f',{{"{_SENTINEL_KEY}":true}}]'))


def _type_prefix(value: Column | str) -> Column:
    return F.substring(F.schema_of_variant(value), 1, 3)
