"""Decode CDC messages into rows. All functions support both batch and streaming DataFrames.

A *version* is a message whose value contains an id: the full row after an insert or update. A
*tombstone* is a message with a null value and an id in its key: a delete. A *change* is either.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when

from keeplake.functions.envelope import (
    envelope_header,
    parse_envelope,
    parse_key,
    payload_field,
    strip_header,
)
from keeplake.functions.values import with_pushdown_barrier
from keeplake.schemas import ENTITIES, LOG_ORDER, Entity, get_distinct_columns, schema

DELETED = "deleted"

POSITION = (*LOG_ORDER, "msg_timestamp")


def is_about(entity: Entity) -> Column:
    return col("topic") == entity.topic


def is_in_topics(topics: Sequence[str]) -> Column:
    return col("topic").isin(*topics)


def key_header(entity: Entity) -> str:
    """Return the envelope header that prefixes the entity's message keys."""
    return envelope_header(entity.key_schema, f"{entity.topic}.Key", entity.required)


def value_header(entity: Entity) -> str:
    """Return the envelope header for values with exactly the entity's declared columns."""
    return envelope_header(entity.schema, f"{entity.topic}.Value", entity.required)


def with_decoded_columns(
    messages: DataFrame, entities: Sequence[Entity] = ENTITIES, all_keys: bool = False
) -> DataFrame:
    """Filter to the entities' messages and add decoded fields alongside the raw columns.

    Adds ``key_id``, ``value_text``, ``value_is_null``, ``value_is_json``, ``has_payload`` and the
    columns of all entities; each message populates only its own entity's columns. Malformed or
    mistyped data becomes null and never fails the job. Only tombstones need their key, so other
    keys are parsed only when ``all_keys`` is set.
    """
    topics = [entity.topic for entity in entities]
    merged_schema = schema(
        **{f.name: f.dataType for entity in entities for f in entity.schema}
    )
    value_is_null = col("msg_value").isNull()
    key_text = strip_header("msg_key", map(key_header, entities))
    text_cols = {
        "key_text": key_text if all_keys else when(value_is_null, key_text),
        "value_text": strip_header("msg_value", _known_headers(topics)),
        "value_is_null": value_is_null,
    }
    key_ids = parse_key("key_text", [entity.key for entity in entities])
    payload = col("envelope.payload")
    decoded_cols = {
        "key_id": coalesce(*map(when, map(is_about, entities), key_ids)),
        "value_is_json": col("envelope").isNotNull(),
        "has_payload": payload.isNotNull(),
    }
    for field in merged_schema:
        field_topics = [
            entity.topic for entity in entities if field.name in entity.columns
        ]
        value = payload_field(payload, field)
        decoded_cols[field.name] = (
            value if field_topics == topics else when(is_in_topics(field_topics), value)
        )
    return (
        messages.filter(is_in_topics(topics))
        .withColumns(text_cols)
        .withColumn(
            "envelope",
            with_pushdown_barrier(parse_envelope("value_text", merged_schema)),
        )
        .withColumns(decoded_cols)
        .drop("key_text", "envelope")
    )


def decode(
    messages: DataFrame, entities: Sequence[Entity] = ENTITIES, all_keys: bool = False
) -> DataFrame:
    """Decode each entity message into a row, dropping the raw bytes and thus any card data."""
    decoded_df = with_decoded_columns(messages, entities, all_keys)
    return decoded_df.select(
        "topic", *POSITION, "key_id", "value_is_null", *get_distinct_columns(entities)
    )


def landed_rows(decoded_df: DataFrame, entity: Entity) -> DataFrame:
    """Return one row per entity message; deletes and malformed messages yield all-null rows."""
    return decoded_df.filter(is_about(entity)).select(entity.columns)


def versions(decoded_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's row versions with their log positions."""
    has_id = col(entity.key).isNotNull()
    return decoded_df.filter(is_about(entity) & has_id).select(
        *POSITION, *entity.columns
    )


def extract_changes(decoded_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the entity's versions and tombstones, with tombstones flagged as ``deleted``."""
    row_id = when(col("value_is_null"), col("key_id")).otherwise(col(entity.key))
    return decoded_df.filter(is_about(entity) & row_id.isNotNull()).select(
        *POSITION,
        row_id.alias(entity.key),
        *entity.attributes,
        col("value_is_null").alias(DELETED),
    )


def decode_versions(messages: DataFrame, entity: Entity) -> DataFrame:
    """Decode only the entity's raw messages and apply ``versions``."""
    return versions(decode(messages, [entity]), entity)


def decode_changes(messages: DataFrame, entity: Entity) -> DataFrame:
    """Decode only the entity's raw messages and apply ``extract_changes``."""
    return extract_changes(decode(messages, [entity]), entity)


def _known_headers(topics: Sequence[str]) -> Iterator[str]:
    """Yield the value header of each known schema version for the topics, newest first."""
    for entity in ENTITIES:
        undeclared_fields = (*entity.withheld, *entity.added)
        if entity.topic in topics:
            for num_fields in range(len(undeclared_fields), -1, -1):
                yield value_header(entity.including(*undeclared_fields[:num_fields]))
