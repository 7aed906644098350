"""Strict parsing and lossless serialisation of JSON columns."""

from __future__ import annotations

from collections.abc import Iterable
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    regexp_replace,
    schema_of_variant,
    struct,
    to_json,
    when,
)

from trailwatch.functions.columns import ColumnOrName

_STRICT_PARSE_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
}
_JSON_WRITE_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreNullFields": "false",
}
_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)


def parse_json_objects(document: ColumnOrName, keys: Iterable[str]) -> Column:
    """Parse a JSON array of objects into structs, returning null for any other or malformed input.

    Each key becomes a VARIANT field that preserves its JSON type; see ``json_text`` and the other
    ``json_*`` accessors. By itself, ``from_json`` accepts a single object as an array and ignores
    trailing text. Wrapping the document as the first element of a two-element array rejects both.
    The second element is a random sentinel, so a document cannot close the outer array itself.
    """
    keys, sentinel = list(keys), uuid4().hex
    schema = ", ".join(f"`{key}`: variant" for key in keys)
    wrapped = concat(lit("["), document, lit(f',[{{"{keys[0]}": "{sentinel}"}}]]'))
    parsed = from_json(
        wrapped, f"array<array<struct<{schema}>>>", _STRICT_PARSE_OPTIONS
    )

    def is_valid(outer_array: Column) -> Column:
        has_sentinel = json_text(get(get(outer_array, 1), 0)[keys[0]]) == sentinel
        return has_sentinel & forall(get(outer_array, 0), isnotnull)

    validated = F.filter(array(parsed), is_valid)
    return get(get(validated, 0), 0)


def json_text(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_boolean(value: Column) -> Column:
    """Return the value if it is a JSON boolean, otherwise null."""
    return when(schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def json_number(value: Column) -> Column:
    """Return the value as a double if it is a JSON number, otherwise null."""
    return when(
        ~schema_of_variant(value).isin("STRING", "BOOLEAN"), value.try_cast("double")
    )


def json_instant(value: Column) -> Column:
    """Parse an ISO 8601 timestamp with Z or an offset, truncated to microseconds; otherwise null."""
    text = json_text(value)
    with_seconds = regexp_replace(text, r"(T\d\d:\d\d)(?!:)", "$1:00")
    return when(text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp"))


def to_json_object(*columns: ColumnOrName) -> Column:
    """Serialise columns as a JSON object, with explicit nulls and microsecond UTC timestamps."""
    return to_json(struct(*columns), _JSON_WRITE_OPTIONS)
