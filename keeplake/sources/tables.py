"""Table readers for a data directory, where each table is a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keeplake.operators.skew import estimate_size_bytes
from keeplake.schemas import (
    CARD_NUMBER,
    CUSTOMERS,
    LONG,
    MESSAGES_SCHEMA,
    ORDERS,
    TEXT,
    schema,
)
from keeplake.sinks.formats import PARQUET, lake_format

_MIN_SPLIT_BYTES = 4 << 20
_MIN_BYTES_PER_TASK = 512 << 10


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def shop_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read(spark, data_dir, "shop_customers", CUSTOMERS.schema)


def shop_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source orders. The schema excludes card numbers, so they are never read."""
    return _read(spark, data_dir, "shop_orders", ORDERS.schema)


def read_shop_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return shop_customers(spark, data_dir), shop_orders(spark, data_dir)


def read_order_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read each order's customer ID and card number.

    Callers may compare card numbers, but must never persist them or include them in results.
    """
    return _read(
        spark, data_dir, "shop_orders", schema(customer_id=LONG, **{CARD_NUMBER: TEXT})
    )


def lake_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_lake(spark, data_dir, "lake_customers", CUSTOMERS.lake_schema)


def lake_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_lake(spark, data_dir, "lake_orders", ORDERS.lake_schema)


def read_lake_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return lake_customers(spark, data_dir), lake_orders(spark, data_dir)


def change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_log(spark, table_path(data_dir, "change_log"))


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored change log, repartitioning if needed to parallelize parsing."""
    messages = spark.read.schema(MESSAGES_SCHEMA).parquet(path)
    return repartition_for_parsing(messages, estimate_size_bytes(messages))


def read_log_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change log without the message keys and values."""
    return _read(spark, data_dir, "change_log", MESSAGES_SCHEMA).drop(
        "msg_key", "msg_value"
    )


def repartition_for_parsing(messages: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition messages only if there are so few input splits that most cores would be idle.

    The log compresses very well, so even a small file contains a lot of JSON to parse.
    """
    num_cores = messages.sparkSession.sparkContext.defaultParallelism
    num_splits = math.ceil(size_bytes / _MIN_SPLIT_BYTES)
    num_tasks = min(num_cores, size_bytes // _MIN_BYTES_PER_TASK)
    return (
        messages.repartition(num_tasks, "msg_offset")
        if num_tasks > 2 * num_splits
        else messages
    )


def _read_lake(
    spark: SparkSession, data_dir: str, name: str, read_schema: StructType
) -> DataFrame:
    """Read a lake table using the table format configured for the session."""
    table_format = lake_format(spark)
    if table_format is PARQUET:
        return _read(spark, data_dir, name, read_schema)
    table = table_format.by_batch(spark, table_path(data_dir, name), read_schema)
    return table.read().select(read_schema.fieldNames())


def _read(
    spark: SparkSession, data_dir: str, name: str, read_schema: StructType
) -> DataFrame:
    """Read only the columns in ``read_schema``, dropping any other data or partition columns."""
    df = spark.read.schema(read_schema).parquet(table_path(data_dir, name))
    return df.select(read_schema.fieldNames())
