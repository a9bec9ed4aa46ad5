"""Change log health checks: offset gaps and schema drift."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    inline,
    lag,
    max_by,
    min_by,
    shiftright,
    size,
    transform,
)

from keeplake.functions.envelope import parse_schema_fields, strip_payload
from keeplake.functions.values import any_of, with_pushdown_barrier
from keeplake.jobs import job
from keeplake.operators.changes import is_about
from keeplake.schemas import ENTITIES
from keeplake.sinks.workspace import materialize
from keeplake.sources import tables

# Offsets are compared within blocks of size 2**_BLOCK_BITS.
_BLOCK_BITS = 16


def find_offset_gaps(messages: DataFrame, block_bits: int = _BLOCK_BITS) -> DataFrame:
    """Find the ranges of missing offsets between consecutive messages of each topic partition.

    A partition is too large to sort in one task, so gaps are detected within fixed-size offset
    blocks and then across the boundaries of adjacent blocks.
    """
    partition_keys = ["topic", "msg_partition"]
    message_ranges = messages.select(
        *partition_keys,
        shiftright("msg_offset", block_bits).alias("block"),
        col("msg_offset").alias("first_offset"),
        col("msg_offset").alias("last_offset"),
        col("msg_timestamp").alias("first_time"),
        col("msg_timestamp").alias("last_time"),
    )
    block_ranges = message_ranges.groupBy(*partition_keys, "block").agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        min_by("first_time", "first_offset").alias("first_time"),
        max_by("last_time", "last_offset").alias("last_time"),
    )
    return _find_gaps_between_ranges(message_ranges, [*partition_keys, "block"]).union(
        _find_gaps_between_ranges(block_ranges, partition_keys)
    )


def _find_gaps_between_ranges(
    ranges: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    offset_window = Window.partitionBy(*partition_keys).orderBy("first_offset")
    first_missing = lag("last_offset").over(offset_window) + 1
    return ranges.select(
        "topic",
        "msg_partition",
        first_missing.alias("first_missing"),
        (col("first_offset") - 1).alias("last_missing"),
        (col("first_offset") - first_missing).alias("missing_messages"),
        lag("last_time").over(offset_window).alias("before_time"),
        col("first_time").alias("after_time"),
    ).filter(col("missing_messages") > 0)


def detect_schema_drift(messages: DataFrame) -> DataFrame:
    """List the fields and types in each topic's embedded schemas, with first and last seen times.

    A topic has few distinct schemas, so messages are aggregated by schema first and only the
    distinct schemas are parsed.
    """
    schema_stats = materialize(
        messages.select(
            "topic", "msg_timestamp", col("msg_value").cast("string").alias("text")
        )
        .withColumn("header", with_pushdown_barrier(strip_payload("text")))
        .groupBy("topic", "header")
        .agg(
            count("*").alias("messages"),
            F.min("msg_timestamp").alias("first_seen"),
            F.max("msg_timestamp").alias("last_seen"),
        )
        .withColumn(
            "fields",
            with_pushdown_barrier(
                _extract_names_and_types(parse_schema_fields("header"))
            ),
        )
        .filter(size("fields") > 0)
        .drop("header")
    )
    topic_totals = schema_stats.groupBy("topic").agg(
        F.sum("messages").alias("described")
    )
    is_declared = any_of(
        is_about(e) & col("field_name").isin(e.source_columns) for e in ENTITIES
    )
    return (
        schema_stats.select("*", inline("fields"))
        .groupBy("topic", "field_name", "wire_type")
        .agg(
            F.sum("messages").alias("messages"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .join(topic_totals, "topic")
        .withColumns(
            {"in_all": col("messages") == col("described"), "declared": is_declared}
        )
        .drop("described")
    )


def _extract_names_and_types(fields: Column) -> Column:
    return array_distinct(
        transform(fields, lambda field: field.dropFields("logical_name"))
    )


@job
def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect lost messages by finding offset gaps in each topic partition."""
    return find_offset_gaps(tables.read_log_metadata(spark, data_dir))


@job
def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect upstream schema changes, and the fields that the declared schemas would drop."""
    return detect_schema_drift(tables.change_log(spark, data_dir))
