"""Inserts that emulate the source database: serial IDs, default timestamps, foreign key checks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from keeplake.functions.times import at
from keeplake.functions.values import null_as_zero
from keeplake.operators.ordered import with_row_number
from keeplake.schemas import CUSTOMERS, ORDERS, Entity
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.plain import empty_dataframe


def get_max_id(df: DataFrame, entity: Entity) -> int:
    """Return the maximum ID, or 0 if ``df`` is empty."""
    return df.agg(null_as_zero(F.max(entity.key))).first()[0]


def insert_customers(
    table: BatchTable, df: DataFrame, order: str, now: datetime
) -> None:
    """Append customers, assigning the next sequential IDs sorted by the ``order`` column.

    Existing rows are not rewritten. Columns missing from ``df`` are filled with null, except
    ``created_at``, which defaults to ``now``.
    """
    _insert(table, df, CUSTOMERS, order, now)


def insert_orders(
    table: BatchTable, df: DataFrame, customers: DataFrame, order: str, now: datetime
) -> None:
    """Append orders as in ``insert_customers``, rejecting the batch if any customer is unknown."""
    unknown_customer = (
        df.select("customer_id")
        .distinct()
        .join(customers, "customer_id", "anti")
        .first()
    )
    if unknown_customer:
        raise ValueError(f"there is no customer {unknown_customer.customer_id}")
    _insert(table, df, ORDERS, order, now)


def _insert(
    table: BatchTable, df: DataFrame, entity: Entity, order: str, now: datetime
) -> None:
    if "created_at" not in df.columns:
        df = df.withColumn("created_at", at(now))
    next_id = get_max_id(table.read(), entity) + 1
    df = with_row_number(df, [order], "_number").withColumn(
        entity.key, col("_number") + next_id
    )
    padded_df = empty_dataframe(table.spark, entity.schema).unionByName(
        df, allowMissingColumns=True
    )
    table.append(padded_df.to(entity.schema), table.last_batch() + 1)
