"""The connector's wire format: UTF-8 JSON ``{"schema": ..., "payload": {...}}``.

The payload is the flat row. Dates are encoded as days and timestamps as microseconds since the Unix
epoch. They are parsed as integers and converted; parsing them as temporal types gives wrong values.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Callable, Collection, Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    date_from_unix_date,
    from_json,
    get,
    isnotnull,
    lit,
    nullif,
    octet_length,
    overlay,
    regexp_extract,
    schema_of_variant,
    startswith,
    struct,
    substring_index,
    timestamp_micros,
    to_json,
    transform,
    try_variant_get,
    unix_date,
    unix_micros,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructField, StructType, VariantType

from keeplake.functions.values import ColumnOrName, column, let
from keeplake.schemas import BOOLEAN, DATE, DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema


class _WireType(NamedTuple):
    label: str
    carrier: DataType
    logical_name: str | None = None
    encode: Callable[[ColumnOrName], Column] = column
    decode: Callable[[ColumnOrName], Column] = column


# Maps each Spark type to its name in the message schema and its encoding in the payload.
_WIRE_TYPES = {
    LONG: _WireType("int64", LONG),
    DOUBLE: _WireType("double", DOUBLE),
    TEXT: _WireType("string", TEXT),
    DATE: _WireType("int32", INT, "time.Date", unix_date, date_from_unix_date),
    TIMESTAMP: _WireType(
        "int64", LONG, "time.MicroTimestamp", unix_micros, timestamp_micros
    ),
}

COLUMN_TYPES = {data_type.simpleString(): data_type for data_type in _WIRE_TYPES}

# JSON has no literals for these doubles, so they are encoded as strings.
_NON_FINITE = ("NaN", "Infinity", "-Infinity")

_STRICT_JSON = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "suspect",
}

_PAYLOAD_MEMBER = '"payload":'

# Marks the JSON added by ``_wrap_with_sentinel``. The key is random so messages cannot forge it.
_SENTINEL_KEY = f"s{secrets.token_hex(6)}"
_SENTINEL_OBJECT = f'{{"{_SENTINEL_KEY}":true}}'


def envelope_header(
    fields: StructType, name: str, required: Collection[str] = ()
) -> str:
    """Build the message prefix up to the payload value, which all rows of a table share."""

    def describe_field(field: StructField) -> dict[str, object]:
        wire_type = _WIRE_TYPES[field.dataType]
        logical = (
            {"name": wire_type.logical_name, "version": 1}
            if wire_type.logical_name
            else {}
        )
        optional = field.name not in required
        return {
            "type": wire_type.label,
            "optional": optional,
            **logical,
            "field": field.name,
        }

    wire_schema = {
        "type": "struct",
        "fields": [*map(describe_field, fields)],
        "optional": False,
        "name": name,
    }
    return (
        '{"schema":'
        + json.dumps(wire_schema, separators=(",", ":"))
        + ","
        + _PAYLOAD_MEMBER
    )


def encode_envelope(fields: StructType, header: str) -> Column:
    """Serialize the columns in ``fields`` as a JSON message."""
    payload = struct(
        *(_WIRE_TYPES[f.dataType].encode(f.name).alias(f.name) for f in fields)
    )
    return concat(
        lit(header), to_json(payload, {"ignoreNullFields": "false"}), lit("}")
    )


def strip_header(raw: ColumnOrName, headers: Iterable[str]) -> Column:
    """Cast message bytes to a string, removing the schema if it matches one of ``headers``.

    The schema is two thirds of a message, and a prefix match is far cheaper than parsing it. The
    result has the same payload and is valid JSON if and only if the original was.
    """
    raw = column(raw)
    payload_prefix = lit(("{" + _PAYLOAD_MEMBER).encode())
    stripped = (
        when(startswith(raw, lit(header)), overlay(raw, payload_prefix, 1, len(header)))
        for header in map(str.encode, headers)
    )
    return coalesce(*stripped, raw).cast("string")


def parse_envelope(text: ColumnOrName, fields: StructType) -> Column:
    """Parse a message into a struct with a ``payload`` field, or null if it is not valid JSON.

    The payload is null unless it is a JSON object. Missing fields and fields of the wrong type are
    null. Use ``payload_field`` to read the fields.
    """
    wire_schema = schema(
        **{field.name: _WIRE_TYPES[field.dataType].carrier for field in fields}
    )

    def restore_non_finite(payload: Column) -> Column:
        for name in (field.name for field in fields if field.dataType == DOUBLE):
            reparsed = _parse_with_sentinel(text, payload=schema(**{name: TEXT}))
            string_value = _unwrap_message(reparsed).payload[name]
            non_finite = when(
                string_value.isin(*_NON_FINITE), string_value.cast("double")
            )
            quoted_name = f"`{name.replace('`', '``')}`"
            payload = payload.withField(
                quoted_name, coalesce(payload[name], non_finite)
            )
        return payload

    return _parse_member(text, "payload", wire_schema, mend=restore_non_finite)


def parse_key(text: ColumnOrName, names: Sequence[str]) -> list[Column]:
    """Extract the named IDs from a message key, with a regex fast path for a single positive ID."""
    parsed = parse_envelope(text, schema(**dict.fromkeys(names, LONG))).payload

    def extract_id(name: str) -> Column:
        pattern = rf'^\{{{_PAYLOAD_MEMBER}\{{"{name}":([1-9]\d{{0,17}})\}}\}}\z'
        return nullif(regexp_extract(text, pattern, 1), lit("")).cast("long")

    return [
        when(isnotnull(text), coalesce(extract_id(name), parsed[name]))
        for name in names
    ]


def payload_field(payload: Column, field: StructField) -> Column:
    """Decode a field of a parsed payload to its column type."""
    return _WIRE_TYPES[field.dataType].decode(payload[field.name])


def payload_as_string_map(text: ColumnOrName) -> Column:
    """Parse the payload as a string map, which distinguishes explicit nulls from missing fields."""
    return from_json(text, "payload map<string, string>").payload


def split_envelope(text: ColumnOrName) -> Column:
    """Split a message into a ``header`` for ``parse_schema_fields`` and a payload ``body``.

    Both are strings. The header has no row data and is identical for messages with the same schema,
    so each schema only needs parsing once. The body omits the schema if the schema comes first, as
    in connector output. The body can replace the message only if the header is valid JSON.
    """
    separator = "," + _PAYLOAD_MEMBER

    def is_valid_without_schema(parsed: Column) -> Column:
        return _is_clean_parse(parsed) & _unwrap_message(parsed)["schema"].isNull()

    def to_struct(header: Column, body: Column) -> Column:
        return struct(header.alias("header"), body.alias("body"))

    def split(prefix: Column) -> Column:
        message = column(text)
        rest = overlay(message.cast("binary"), lit(b"{"), 1, octet_length(prefix) + 1)
        rest = rest.cast("string")
        is_payload = let(
            _parse_with_sentinel(rest, schema=TEXT), is_valid_without_schema
        )
        header = concat(prefix, lit(separator + "null}"))
        # Only an object is guaranteed to override a duplicate payload key in the prefix.
        body = when(rest.startswith("{" + _PAYLOAD_MEMBER + "{"), rest).otherwise(
            message
        )
        fallback = to_struct(to_json(_parse_schema(text)), message)
        return when(is_payload, to_struct(header, body)).otherwise(fallback)

    return let(substring_index(text, separator, 1), split)


def strip_payload(text: ColumnOrName) -> Column:
    """Remove the row data from a message without changing its ``parse_schema_fields`` result."""
    return split_envelope(text).header


def parse_schema_fields(text: ColumnOrName) -> Column:
    """Extract ``field_name``, ``wire_type`` and ``logical_name`` from each ``schema.fields`` entry.

    Entries are skipped unless the first two are strings. Returns null for invalid JSON.
    """
    json_keys = {"field_name": "field", "wire_type": "type", "logical_name": "name"}

    def get_string(entry: Column, key: str) -> Column:
        member = try_variant_get(entry, f"$.{key}", "variant")
        return when(schema_of_variant(member) == "STRING", member.cast("string"))

    entries = transform(
        try_variant_get(_parse_schema(text)["schema"]["fields"], "$", "array<variant>"),
        lambda entry: struct(
            *(get_string(entry, key).alias(name) for name, key in json_keys.items())
        ),
    )
    return F.filter(
        entries, lambda e: e.field_name.isNotNull() & e.wire_type.isNotNull()
    )


def column_type(entry: Column) -> Column:
    """Map a ``parse_schema_fields`` entry to a type name in ``COLUMN_TYPES``."""
    temporal_cases = (
        when(
            entry.logical_name.endswith(wire_type.logical_name),
            data_type.simpleString(),
        )
        for data_type, wire_type in _WIRE_TYPES.items()
        if wire_type.logical_name
    )
    return coalesce(
        *temporal_cases,
        when(entry.wire_type.startswith("int"), LONG.simpleString()),
        when(entry.wire_type.isin("float", "double"), DOUBLE.simpleString()),
        lit(TEXT.simpleString()),
    )


def _parse_schema(text: ColumnOrName) -> Column:
    return _parse_member(text, "schema", schema(fields=VariantType()))


def _parse_member(
    text: ColumnOrName,
    name: str,
    data_type: DataType,
    mend: Callable[[Column], Column] = column,
) -> Column:
    """Return a struct with one top-level member of the message, or null for invalid JSON.

    A clean message is parsed exactly once. Spark flags both syntax errors and type mismatches as
    corrupt records, so only those few messages are reparsed to distinguish the two cases.
    """

    def validate(parsed: Column) -> Column:
        member = _unwrap_message(parsed)[name]
        return when(_is_clean_parse(parsed), struct(member.alias(name))).when(
            _is_json(text), struct(mend(member).alias(name))
        )

    return let(_parse_with_sentinel(text, **{name: data_type}), validate)


def _wrap_with_sentinel(text: ColumnOrName) -> Column:
    """Wrap the text in an array where the sentinel is second only if the text is one JSON value.

    Spark's parser stops after the first value and would otherwise accept trailing bytes. Malformed
    input can close the array early, but cannot forge the sentinel or reopen the array.
    """
    return concat(lit(f'{{"{_SENTINEL_KEY}":['), text, lit(f",{_SENTINEL_OBJECT}]}}"))


def _parse_with_sentinel(text: ColumnOrName, **members: DataType) -> Column:
    array_type = ArrayType(schema(**members, **{_SENTINEL_KEY: BOOLEAN}))
    return from_json(
        _wrap_with_sentinel(text),
        schema(**{_SENTINEL_KEY: array_type}, suspect=TEXT),
        _STRICT_JSON,
    )


def _unwrap_message(parsed: Column) -> Column:
    return get(parsed[_SENTINEL_KEY], 0)


def _is_clean_parse(parsed: Column) -> Column:
    return parsed.suspect.isNull() & get(parsed[_SENTINEL_KEY], 1)[_SENTINEL_KEY]


def _is_json(text: ColumnOrName) -> Column:
    elements = from_json(
        _wrap_with_sentinel(text),
        schema(**{_SENTINEL_KEY: ArrayType(TEXT)}),
        _STRICT_JSON,
    )[_SENTINEL_KEY]
    return get(elements, 1) == _SENTINEL_OBJECT
