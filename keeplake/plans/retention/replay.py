"""Historical backfill and backtesting of churn scores."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    lag,
    least,
    lit,
    sequence,
    when,
)

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.functions.times import DAY, HOUR, as_utc, at, period_number, period_start
from keeplake.functions.values import as_indicator, null_as_zero
from keeplake.jobs import job
from keeplake.operators.figures import mark_cancelled
from keeplake.operators.first_day import on_first_day, with_registration
from keeplake.operators.ordered import min_before, with_window_columns, sum_before
from keeplake.operators.skew import find_hot_keys
from keeplake.sinks.daily import DailyTable
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_END


def compute_hourly_scores(
    customers: DataFrame,
    orders: DataFrame,
    end_time: datetime,
    rules: RiskRules = STREAM_RULES,
) -> DataFrame:
    """Compute scores at each hour boundary up to ``end_time`` over a sliding lookback window.

    A row created in hour h is included in the analyses for hours h + 1 to h + lookback. Orders are
    pre-aggregated by customer, hour and product, so the product catalogue bounds the rows per
    customer. The aggregates are exploded into their analysis hours only after the last shuffle.
    """
    # Count a product only after its previous hour range ends, so distinct counts are additive.
    product_window = Window.partitionBy("customer_id", "product").orderBy(
        "first_hour", "last_hour"
    )
    first_counted_hour = greatest(
        "first_hour", lag("last_hour").over(product_window) + 1
    )
    aggregates = [
        F.sum("total_orders").alias("total_orders"),
        F.sum("cancelled_orders").alias("cancelled_orders"),
        F.min("first_order_time").alias("first_order_time"),
        F.max("last_order_time").alias("last_order_time"),
    ]
    new_products = when(col("hour") >= col("counts_from"), col("products")).otherwise(0)
    return (
        _aggregate_by_hour_range(customers, orders, end_time, rules)
        .repartition("customer_id")
        .withColumn("counts_from", first_counted_hour)
        .groupBy("customer_id", "first_hour", "last_hour", "counts_from")
        .agg(*aggregates, count("product").alias("products"))
        .withColumn("hour", explode(sequence("first_hour", "last_hour")))
        .groupBy(
            period_start(col("hour"), HOUR).alias("analysis_timestamp"), "customer_id"
        )
        .agg(*aggregates, F.sum(new_products).alias("unique_products"))
        .withColumn(
            "at_risk_customer", as_indicator(rules.at_risk("analysis_timestamp"))
        )
        .drop("first_order_time", "last_order_time")
    )


def _aggregate_by_hour_range(
    customers: DataFrame, orders: DataFrame, end_time: datetime, rules: RiskRules
) -> DataFrame:
    """Aggregate orders by customer, product and the range of analysis hours that includes them."""
    lookback_hours, remainder = divmod(rules.lookback, HOUR)
    if remainder:
        raise ValueError("an hourly backfill needs a lookback of whole hours")
    marked_orders = mark_cancelled(orders, rules).drop("order_id", "cost")
    hours = [period_number(name, HOUR) for name in ("created_at", "registration_time")]
    return (
        with_registration(marked_orders, customers)
        .withColumn("first_hour", greatest(*hours) + 1)
        .withColumn(
            "last_hour",
            least(least(*hours) + lookback_hours, period_number(end_time, HOUR)),
        )
        .filter(col("created_at").isNotNull() & (col("first_hour") <= col("last_hour")))
        .groupBy("customer_id", "first_hour", "last_hour", "product")
        .agg(
            count("*").alias("total_orders"),
            count_if("cancelled").alias("cancelled_orders"),
            F.min("created_at").alias("first_order_time"),
            F.max("created_at").alias("last_order_time"),
        )
    )


def backtest(
    customers: DataFrame, orders: DataFrame, rules: RiskRules = STREAM_RULES
) -> DataFrame:
    """Evaluate the rules at each distinct order timestamp in a customer's first day."""
    hot_keys = find_hot_keys(orders, "customer_id")
    marked_orders = mark_cancelled(orders, rules).drop("order_id", "cost")
    first_day_orders = materialize(
        with_registration(marked_orders, customers, hot_keys)
        .filter(on_first_day())
        .select(
            "customer_id",
            "product",
            col("created_at").alias("last_order_time"),
            "cancelled",
        )
    )
    order_events = first_day_orders.withColumns(
        {"total_orders": lit(1), "cancelled_orders": as_indicator("cancelled")}
    )
    first_purchases = (
        first_day_orders.dropna(subset="product")
        .groupBy("customer_id", "product")
        .agg(
            F.min("last_order_time").alias("last_order_time"),
            lit(1).alias("unique_products"),
        )
    )
    count_columns = ("total_orders", "cancelled_orders", "unique_products")
    increments = (
        order_events.unionByName(first_purchases, allowMissingColumns=True)
        .groupBy("customer_id", "last_order_time")
        .agg(*(F.sum(null_as_zero(name)).alias(name) for name in count_columns))
    )
    window_aggregates = {f"earlier_{name}": sum_before(name) for name in count_columns}
    window_aggregates["earliest"] = min_before("last_order_time")
    evaluations = (
        with_window_columns(
            hot_keys.rereadable(increments),
            ["customer_id"],
            ["last_order_time"],
            window_aggregates,
            hot_keys,
        )
        .withColumns(
            {name: col(name) + col(f"earlier_{name}") for name in count_columns}
        )
        .withColumn("first_order_time", coalesce("earliest", "last_order_time"))
        .withColumn("flagged", rules.at_risk_on_last_order())
    )
    return evaluations.groupBy("customer_id").agg(
        count("*").alias("checks"),
        count_if("flagged").alias("flagged_checks"),
        F.min(when(col("flagged"), col("last_order_time"))).alias("first_flagged_at"),
        F.min(when(col("flagged"), col("total_orders"))).alias("orders_at_flag"),
    )


@job
def retention_hourly_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    rules: RiskRules = STREAM_RULES,
    output: str | None = None,
) -> DataFrame:
    """Backfill a date-partitioned risk table with hourly scores up to ``now``."""
    scores = compute_hourly_scores(
        *tables.read_shop_tables(spark, data_dir), now, rules
    )
    path = f"{resolve_output_folder(spark, output)}/hourly_risk"
    table = DailyTable(
        spark, path, scores.schema, "analysis_timestamp", "analysis_date"
    )
    table.write_and_clear(scores, date.min, as_utc(now).date() + DAY)
    return (
        table.read().filter(col("analysis_timestamp") <= at(now)).select(scores.columns)
    )


@job
def retention_backtest(
    spark: SparkSession, data_dir: str, *, rules: RiskRules = STREAM_RULES
) -> DataFrame:
    """Replay each customer's first day to see whether and when the rules would have fired."""
    return backtest(*tables.read_shop_tables(spark, data_dir), rules)
