"""Propagate customer deletes to the append-only lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from keeplake.jobs import job
from keeplake.operators.changes import DELETED, POSITION, decode_changes
from keeplake.operators.latest import last_by
from keeplake.operators.skew import lookup_join
from keeplake.schemas import CUSTOMERS, LOG_ORDER
from keeplake.sinks.plain import overwrite_table
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables


def find_deleted_customers(customer_changes: DataFrame) -> DataFrame:
    """Return customers whose latest change is a delete, with its timestamp as ``deleted_at``."""
    changes = customer_changes.select(*POSITION, "customer_id", DELETED)
    return (
        last_by(changes, ["customer_id"], LOG_ORDER)
        .filter(DELETED)
        .select("customer_id", col("msg_timestamp").alias("deleted_at"))
    )


def erase_customer_data(
    customers: DataFrame, orders: DataFrame, deleted: DataFrame, folder: str
) -> DataFrame:
    """Write both tables to ``folder`` without the deleted customers, then an erasure report."""
    report = deleted = materialize(deleted)
    deleted_ids = deleted.select("customer_id")
    for table_name, df, count_column in (
        ("lake_customers", customers, "customer_rows"),
        ("lake_orders", orders, "order_rows"),
    ):
        retained = lookup_join(df, deleted_ids, "customer_id", "anti").select(
            df.columns
        )
        overwrite_table(retained, tables.table_path(folder, table_name))
        row_counts = df.groupBy("customer_id").agg(count("*").alias(count_column))
        report = report.join(row_counts, "customer_id", "left").fillna(0, count_column)
    return overwrite_table(report, f"{folder}/receipt")


@job
def lake_customer_erasure(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the lake without deleted customers and their orders, and return the erasure report."""
    deleted = find_deleted_customers(
        decode_changes(tables.change_log(spark, data_dir), CUSTOMERS)
    )
    folder = f"{resolve_output_folder(spark, output)}/erased"
    return erase_customer_data(
        *tables.read_lake_tables(spark, data_dir), deleted, folder
    )
