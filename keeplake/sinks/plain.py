"""Helpers for writing full tables and creating empty DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from keeplake.session import default_settings

# Unlike legacy INT96, this encoding has min/max statistics, so timestamp filters skip row groups.
PARQUET_DEFAULTS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(null_columns).filter(lit(False))


def write_parquet(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] | None = None,
    mode: str = "overwrite",
    **options: str,
) -> None:
    """Write Parquet with the library defaults, restoring the session settings afterwards."""
    with default_settings(rows.sparkSession, PARQUET_DEFAULTS):
        rows.write.options(**options).parquet(path, mode, partition_by)


def overwrite_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and read it back."""
    write_parquet(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
