"""Storage round-trip check: write rows as CSV, read them back as strings and count them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keeplake.jobs import job
from keeplake.reporting import report_counts
from keeplake.sinks.workspace import resolve_output_folder
from keeplake.sources import tables

# Escape quotes by doubling them, and otherwise leave string values unchanged.
_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_and_read_csv(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as headerless CSV, and read it back without a schema.

    Columns are read as strings named ``_c0``, ``_c1`` and so on; empty strings are read as null.
    """
    writer = df.write.mode("overwrite").options(**_CSV_OPTIONS)
    writer.csv(path, emptyValue="", timestampFormat=_TIMESTAMP_FORMAT)
    csv_df = df.sparkSession.read.options(**_CSV_OPTIONS).csv(path, multiLine=True)
    report_counts(f"CSV check at {path}", rows=csv_df)
    return csv_df


def round_trip_id_range(spark: SparkSession, path: str, num_rows: int = 5) -> DataFrame:
    """Round-trip a range of IDs through CSV as a smoke test that needs no input data."""
    return write_and_read_csv(spark.range(num_rows), path)


@job
def csv_export_check(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export all orders as CSV, overwriting any previous export, and read them back as strings."""
    path = f"{resolve_output_folder(spark, output)}/csv_export"
    return write_and_read_csv(tables.shop_orders(spark, data_dir), path)
