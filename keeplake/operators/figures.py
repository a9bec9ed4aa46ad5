"""Time filters for the shop tables and per-customer order metrics used by the churn rules."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, count_if

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.functions.times import at


def is_recent(now: datetime, lookback: timedelta) -> Column:
    """Check whether ``created_at`` is at or after ``now - lookback``. Future timestamps match."""
    return col("created_at") >= at(now - lookback)


def filter_recent(
    df: DataFrame, now: datetime, lookback: timedelta = STREAM_RULES.lookback
) -> DataFrame:
    return df.filter(is_recent(now, lookback))


def filter_created_before(df: DataFrame, cutoff: datetime) -> DataFrame:
    return df.filter(col("created_at") < at(cutoff))


def mark_cancelled(orders: DataFrame, rules: RiskRules = STREAM_RULES) -> DataFrame:
    """Add a ``cancelled`` flag and drop ``description``, which dominates the row size."""
    return orders.withColumn("cancelled", rules.cancelled()).drop("description")


def aggregate_order_metrics(
    flagged_orders: DataFrame, also: Sequence[Column] = ()
) -> DataFrame:
    """Aggregate order counts, amounts and first and last order times per customer, ignoring nulls.

    Expects orders flagged by ``mark_cancelled``. ``also`` adds aggregates to the same pass. Metrics
    the caller does not select are pruned, along with their input columns.
    """
    return flagged_orders.groupBy("customer_id").agg(
        count("order_id").alias("total_orders"),
        count_distinct("product").alias("unique_products"),
        avg("cost").alias("avg_order_value"),
        F.sum("cost").alias("total_spent"),
        count_if("cancelled").alias("cancelled_orders"),
        F.min("created_at").alias("first_order_time"),
        F.max("created_at").alias("last_order_time"),
        *also,
    )
