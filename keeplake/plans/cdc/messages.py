"""Jobs that encode and decode CDC messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, shiftleft, shiftrightunsigned

from keeplake.functions.envelope import encode_envelope
from keeplake.functions.times import at
from keeplake.jobs import job
from keeplake.operators.changes import decode, key_header, value_header
from keeplake.schemas import CUSTOMERS, ORDERS, Entity
from keeplake.sinks.plain import overwrite_table
from keeplake.sinks.workspace import resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_END

# Each snapshot topic has 2**_PARTITION_BITS partitions.
_PARTITION_BITS = 6


def build_snapshot_messages(
    df: DataFrame, entity: Entity, sent_at: datetime
) -> DataFrame:
    """Encode each row as a change log message. The input must have unique keys.

    The key's low bits give the partition and the remaining bits the offset, so positions are
    unique and deterministic without a shuffle or a counter.
    """
    row_id = col(entity.key)
    key = encode_envelope(entity.key_schema, key_header(entity))
    value = encode_envelope(entity.schema, value_header(entity))
    return df.select(
        key.cast("binary").alias("msg_key"),
        value.cast("binary").alias("msg_value"),
        lit(entity.topic).alias("topic"),
        pmod(row_id, lit(1 << _PARTITION_BITS)).cast("int").alias("msg_partition"),
        shiftrightunsigned(row_id, _PARTITION_BITS).alias("msg_offset"),
        at(sent_at).alias("msg_timestamp"),
        lit(0).alias("timestamp_type"),
    )


@job
def cdc_encode_snapshot(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Write both source tables as a change log that the streaming jobs can read."""
    customers, orders = tables.read_shop_tables(spark, data_dir)
    change_log = overwrite_table(
        build_snapshot_messages(customers, CUSTOMERS, now).union(
            build_snapshot_messages(orders, ORDERS, now)
        ),
        tables.table_path(resolve_output_folder(spark, output), "change_log"),
    )
    return change_log.select(
        "topic",
        (shiftleft("msg_offset", _PARTITION_BITS) + col("msg_partition")).alias(
            "row_id"
        ),
        col("msg_key").cast("string"),
        col("msg_value").cast("string"),
        "msg_partition",
        "msg_offset",
    )


@job
def cdc_decode_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the whole log with each message's position, to trace lake rows to their messages."""
    return decode(tables.change_log(spark, data_dir), all_keys=True)
