"""Registration and profiling of the source tables in the Spark catalog."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    inline,
    lit,
    struct,
)

from keeplake.jobs import job
from keeplake.reporting import report
from keeplake.schemas import CUSTOMERS, ORDERS
from keeplake.session import default_settings
from keeplake.sinks.plain import PARQUET_DEFAULTS
from keeplake.sinks.workspace import resolve_output_folder
from keeplake.sources import tables


def load_tables(
    spark: SparkSession,
    dataframes: Mapping[str, DataFrame],
    database: str,
    base_path: str,
) -> None:
    """Save each DataFrame under ``base_path`` as ``database.name``, overwriting existing tables."""
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})
    for name, df in dataframes.items():
        writer = (
            df.write.format("parquet")
            .mode("overwrite")
            .option("path", f"{base_path}/{name}")
        )
        with default_settings(spark, PARQUET_DEFAULTS):
            writer.saveAsTable(f"{database}.{name}")
    report(f"database {database}", tables=list_tables(spark, database))


def list_tables(spark: SparkSession, database: str) -> list[str]:
    tables_df = spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": database})
    return sorted(
        table.tableName for table in tables_df.collect() if not table.isTemporary
    )


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Return one row per column with its position and exact row, null and distinct counts."""
    column_stats = [
        struct(
            lit(table_name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            count("*").alias("row_count"),
            count_if(col(name).isNull()).alias("null_count"),
            count_distinct(name).alias("distinct_count"),
        )
        for position, name in enumerate(df.columns, start=1)
    ]
    return df.agg(array(*column_stats).alias("lines")).select(inline("lines"))


@job
def source_tables_load(
    spark: SparkSession,
    data_dir: str,
    *,
    database: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Load both source tables into the catalog, and profile every column.

    The tables are created in ``database``, which defaults to the session's current database.
    """
    database = database or spark.catalog.currentDatabase()
    dataframes = dict(
        zip((CUSTOMERS.name, ORDERS.name), tables.read_shop_tables(spark, data_dir))
    )
    load_tables(
        spark,
        dataframes,
        database,
        f"{resolve_output_folder(spark, output)}/{database}",
    )
    profiles = (
        profile_columns(spark.table(f"{database}.{name}"), name) for name in dataframes
    )
    return reduce(DataFrame.union, profiles)
