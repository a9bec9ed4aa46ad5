"""Partitioning, schema evolution, backfill and compaction for the orders lake table."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from keeplake.functions.risk import STREAM_RULES
from keeplake.functions.times import DAY, at, utc_now
from keeplake.functions.values import any_of, null_as_false
from keeplake.jobs import job
from keeplake.operators.changes import decode, landed_rows
from keeplake.schemas import BOOLEAN, LONG, ORDERS, TIMESTAMP, schema
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.daily import DailyTable
from keeplake.sinks.snapshots import SnapshotTable
from keeplake.sinks.workspace import resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_START

ORDERS_WITH_COUPON = ORDERS.including(*ORDERS.added)

COMPACTED_ORDERS_SCHEMA = schema(
    ORDERS.schema, first_processed_at=TIMESTAMP, processed_at=TIMESTAMP, copies=LONG
)


def compact(table: SnapshotTable) -> None:
    """Deduplicate to one row per order version, and drop rows whose order columns are all null.

    Previously compacted rows keep their ``copies`` count and ``first_processed_at`` timestamp.
    """
    table.publish(
        table.read()
        .filter(any_of(col(name).isNotNull() for name in ORDERS.columns))
        .groupBy(ORDERS.columns)
        .agg(
            F.min(coalesce("first_processed_at", "processed_at")).alias(
                "first_processed_at"
            ),
            F.max("processed_at").alias("processed_at"),
            F.sum(coalesce("copies", lit(1))).alias("copies"),
        )
    )


def backfill(
    table: DailyTable, source_orders: DataFrame, first_day: date, days: int
) -> None:
    """Overwrite ``days`` daily partitions with source orders, flagged as ``backfilled``."""
    backfill_df = source_orders.withColumns(
        {"processed_at": at(utc_now()), "backfilled": lit(True)}
    )
    table.replace_days(backfill_df, first_day, first_day + days * DAY)


@job
def lake_scan_recent(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_START,
    lookback: timedelta = STREAM_RULES.lookback,
    output: str | None = None,
) -> DataFrame:
    """Write the lake orders partitioned by day, and read back only the lookback window."""
    table = DailyTable(
        spark,
        f"{resolve_output_folder(spark, output)}/orders_by_day",
        ORDERS.lake_schema,
    )
    table.write(tables.lake_orders(spark, data_dir))
    return table.read_since(now - lookback)


@job
def lake_schema_evolution(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append orders with a new coupon code column, and read the table with the merged schema."""
    table = BatchTable(
        spark, f"{resolve_output_folder(spark, output)}/orders", ORDERS.lake_schema
    )
    table.append(tables.lake_orders(spark, data_dir), batch_id=0)
    decoded = decode(tables.change_log(spark, data_dir), [ORDERS_WITH_COUPON])
    new_rows = landed_rows(decoded, ORDERS_WITH_COUPON).withColumn(
        "processed_at", at(utc_now())
    )
    table.append(new_rows, batch_id=1)
    return table.read_evolved().select(ORDERS_WITH_COUPON.columns)


@job
def lake_backfill_days(
    spark: SparkSession,
    data_dir: str,
    *,
    first_day: date = date(2025, 2, 10),
    days: int = 7,
    output: str | None = None,
) -> DataFrame:
    """Backfill bad daily partitions in a copy of the lake orders from the source table."""
    path = f"{resolve_output_folder(spark, output)}/orders_by_day"
    table = DailyTable(spark, path, schema(ORDERS.lake_schema, backfilled=BOOLEAN))
    if not table.days():
        table.write(tables.lake_orders(spark, data_dir))
    backfill(table, tables.shop_orders(spark, data_dir), first_day, days)
    return (
        table.read()
        .withColumn("backfilled", null_as_false("backfilled"))
        .drop(table.day_column)
    )


@job
def lake_compaction(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Compact a copy of the lake orders, removing duplicates caused by replays."""
    table = SnapshotTable(
        spark,
        f"{resolve_output_folder(spark, output)}/compact_orders",
        COMPACTED_ORDERS_SCHEMA,
    )
    if not table.exists():
        table.publish(tables.lake_orders(spark, data_dir))
    compact(table)
    return table.read()
