"""Validated ingestion that quarantines invalid messages instead of writing them as nulls."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, map_contains_key, octet_length, when

from keeplake.functions.envelope import payload_as_string_map
from keeplake.functions.values import any_of, first_matching_label
from keeplake.jobs import job
from keeplake.operators.changes import is_about, with_decoded_columns
from keeplake.reporting import report_counts
from keeplake.schemas import (
    ENTITIES,
    INT,
    LONG,
    TEXT,
    Entity,
    get_distinct_columns,
    schema,
)
from keeplake.sinks.formats import lake_format
from keeplake.sinks.workspace import cached
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.landing import FULL_ROUTES, Landing

QUARANTINE_SCHEMA = schema(
    topic=TEXT, msg_partition=INT, msg_offset=LONG, reason=TEXT, value_bytes=LONG
)


def with_quarantine_reason(messages_df: DataFrame) -> DataFrame:
    """Decode messages, adding the value size and the first failed validation as ``reason``."""
    payload = col("sent_fields")

    def check_by_topic(build_checks: Callable[[Entity], list[Column]]) -> Column:
        return any_of(
            is_about(entity) & any_of(build_checks(entity)) for entity in ENTITIES
        )

    value_error = first_matching_label(
        {
            "not_json": ~col("value_is_json"),
            "no_payload": ~col("has_payload"),
            "no_id": check_by_topic(lambda entity: [col(entity.key).isNull()]),
            "wrong_type": check_by_topic(
                lambda entity: [
                    payload[c].isNotNull() & col(c).isNull() for c in entity.columns
                ]
            ),
            "missing_field": check_by_topic(
                lambda entity: [
                    ~map_contains_key(payload, c) for c in entity.source_columns
                ]
            ),
        }
    )
    key_error = when(col("key_id").isNull(), "no_key_id")
    # Reparse only messages with a null field, to distinguish missing, null and mistyped values.
    has_nulls = check_by_topic(
        lambda entity: [col(c).isNull() for c in entity.source_columns]
    )
    sized_df = messages_df.withColumn(
        "value_bytes", octet_length("msg_value").cast("long")
    )
    return (
        with_decoded_columns(
            sized_df, [entity.including(*entity.withheld) for entity in ENTITIES]
        )
        .withColumn("sent_fields", when(has_nulls, payload_as_string_map("value_text")))
        .withColumn(
            "reason", when(col("value_is_null"), key_error).otherwise(value_error)
        )
        .select(*QUARANTINE_SCHEMA.fieldNames(), *get_distinct_columns(ENTITIES))
    )


class ValidatedLanding(Landing):
    """Routes valid messages to their lake tables and invalid messages to a quarantine table.

    ``result`` returns the quarantine table, which stores only message metadata because payloads
    may contain card numbers.
    """

    name = "validated_landing"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder, routes=FULL_ROUTES)
        factory = lake_format(spark).by_batch
        self.quarantine = factory(spark, f"{self.folder}/quarantine", QUARANTINE_SCHEMA)
        self.quarantine.create()

    def transform(self, source: ChangeSource) -> DataFrame:
        return with_quarantine_reason(
            source.messages(self.spark, [entity.topic for entity in ENTITIES])
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("reason").isNull()
        filters = {entity.name: is_valid & is_about(entity) for entity in ENTITIES}
        with cached(batch_df):
            counts = report_counts(
                f"batch {batch_id}", batch_df, **filters, quarantined=~is_valid
            )
            topics = [entity.topic for entity in ENTITIES if counts[entity.name]]
            self.land(batch_df.filter(is_valid), batch_id, topics)
            if counts["quarantined"]:
                invalid_df = batch_df.filter(~is_valid).select(
                    QUARANTINE_SCHEMA.fieldNames()
                )
                self.quarantine.append(invalid_df, batch_id)

    def result(self) -> DataFrame:
        return self.quarantine.read().select(QUARANTINE_SCHEMA.fieldNames())


@job
def cdc_quarantine(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest valid messages and return the quarantined records with their rejection reasons."""
    return ValidatedLanding(spark, output).catch_up(StoredLog.in_folder(data_dir))
