"""Churn scoring directly from the source tables, which have one row per ID."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from keeplake.functions.risk import (
    BATCH_RULES,
    STREAM_RULES,
    RiskRules,
    cancellation_rate,
    is_treated,
)
from keeplake.functions.times import HOUR, as_utc
from keeplake.functions.values import as_indicator, null_as_false
from keeplake.jobs import job
from keeplake.operators.figures import (
    filter_created_before,
    is_recent,
    mark_cancelled,
    aggregate_order_metrics,
    filter_recent,
)
from keeplake.operators.key_set import KeySet
from keeplake.operators.skew import is_broadcastable, lookup_join
from keeplake.plans.retention.score import (
    compute_churn_scores,
    select_customer_profiles,
)
from keeplake.sinks.plain import overwrite_table
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_END

# Settings for scoring one historical week, with thresholds relaxed to include slower shoppers.
HISTORICAL_AS_OF_TIME = datetime(2025, 2, 26, tzinfo=UTC)
WEEK_RULES = RiskRules(
    lookback=timedelta(hours=168),
    span_limit=timedelta(hours=24),
    recency_limit=timedelta(seconds=86400),
)


def get_customer_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return orders for ``customers``. New customers have high IDs, so old files are skipped."""
    customer_ids = customers.select("customer_id")
    if is_broadcastable(customer_ids):
        return orders.join(customer_ids, "customer_id", "semi")
    return KeySet(customer_ids).select_from(orders)


def compute_risk_flags(
    customers: DataFrame,
    orders: DataFrame,
    now: datetime,
    rules: RiskRules = BATCH_RULES,
) -> DataFrame:
    """Compute the risk flag for each new customer with orders, using their full order history."""
    customer_orders = get_customer_orders(
        filter_recent(customers, now, rules.lookback), mark_cancelled(orders, rules)
    )
    at_risk = as_indicator(rules.at_risk(now)).alias("at_risk_customer")
    return aggregate_order_metrics(customer_orders).select("customer_id", at_risk)


def register_recent_views(
    customers: DataFrame, orders: DataFrame, now: datetime, lookback: timedelta
) -> tuple[DataFrame, DataFrame]:
    """Return the customers and orders in the lookback window before ``now``.

    Also register them as the temp views ``recent_customers`` and ``recent_orders``, so custom SQL
    can query exactly the rows used for scoring.
    """
    customers = filter_created_before(filter_recent(customers, now, lookback), now)
    orders = filter_created_before(filter_recent(orders, now, lookback), now)
    customers.createOrReplaceTempView("recent_customers")
    orders.createOrReplaceTempView("recent_orders")
    return customers, orders


def audience(
    customers: DataFrame,
    orders: DataFrame,
    now: datetime,
    rules: RiskRules = STREAM_RULES,
) -> DataFrame:
    """Return at-risk customers in the treatment group, with the fields for campaign messages."""
    cancelled_order = when(
        col("cancelled"), struct("created_at", "order_id", "product")
    )
    last_cancelled = F.max(cancelled_order)["product"].alias("last_cancelled_product")
    treated_orders = mark_cancelled(
        filter_recent(orders, now, rules.lookback), rules
    ).filter(is_treated())
    at_risk = aggregate_order_metrics(treated_orders, [last_cancelled]).filter(
        rules.at_risk(now)
    )
    return (
        filter_recent(customers, now, rules.lookback)
        .join(at_risk, "customer_id")
        .select(
            "customer_id",
            "name",
            "membership_level",
            "shipping_address",
            "total_orders",
            "cancelled_orders",
            "last_cancelled_product",
        )
    )


@job
def batch_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    rules: RiskRules = BATCH_RULES,
) -> DataFrame:
    """Flag newly registered customers at risk of churning, directly from the source tables."""
    customers, orders = tables.read_shop_tables(spark, data_dir)
    return compute_risk_flags(customers, orders, now, rules)


@job
def first_time_customers(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    lookback: timedelta = STREAM_RULES.lookback,
) -> DataFrame:
    """List customers who registered within the lookback window, with or without an order."""
    return select_customer_profiles(
        filter_recent(tables.shop_customers(spark, data_dir), now, lookback)
    )


@job
def new_customer_orders(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    lookback: timedelta = STREAM_RULES.lookback,
) -> DataFrame:
    """List new customers' orders, flagged using both streaming and batch cancellation spellings."""
    orders = tables.shop_orders(spark, data_dir).select(
        "order_id",
        "customer_id",
        "product",
        "cost",
        col("created_at").alias("order_time"),
        as_indicator(STREAM_RULES.cancelled()).alias("is_cancelled"),
        as_indicator(BATCH_RULES.cancelled()).alias("is_cancelled_strict"),
        null_as_false(is_recent(now, lookback)).alias("in_window"),
    )
    customers = first_time_customers(spark, data_dir, now=now, lookback=lookback)
    if not is_broadcastable(customers):
        # Spark cannot estimate the size of the filtered result until it is materialized.
        customers = materialize(customers)
    id_columns = orders.columns[:2]
    detail_columns = orders.columns[2:]
    return lookup_join(orders, customers, "customer_id").select(
        *id_columns, "name", "membership_level", "registration_time", *detail_columns
    )


@job
def order_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order metrics used for scoring over each customer's full history."""
    metrics = aggregate_order_metrics(
        mark_cancelled(tables.shop_orders(spark, data_dir))
    )
    time_columns = ("first_order_time", "last_order_time")
    return metrics.select(
        *(name for name in metrics.columns if name not in time_columns),
        cancellation_rate().alias("cancellation_rate"),
        *time_columns,
        STREAM_RULES.span(HOUR).alias("session_duration_hours"),
        BATCH_RULES.span(HOUR).alias("exact_duration_hours"),
    )


@job
def retention_with_settings(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = HISTORICAL_AS_OF_TIME,
    rules: RiskRules = WEEK_RULES,
    sql: str | None = None,
) -> DataFrame:
    """Recompute scores as of a past time with custom rules, or run ``sql`` over the same input."""
    customers, orders = tables.read_shop_tables(spark, data_dir)
    customers, orders = register_recent_views(customers, orders, now, rules.lookback)
    if sql:
        return spark.sql(sql)
    return compute_churn_scores(customers, orders, now, rules).select(
        "customer_id",
        "total_orders",
        "cancelled_orders",
        "at_risk_customer",
        "test_group",
        "trigger_retention_campaign",
    )


@job
def campaign_audience(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    rules: RiskRules = STREAM_RULES,
    output: str | None = None,
) -> DataFrame:
    """Export the retention campaign audience, keeping one export per value of ``now``."""
    customers, orders = tables.read_shop_tables(spark, data_dir)
    export_path = f"{resolve_output_folder(spark, output)}/audience/now={as_utc(now):%Y%m%dT%H%M%S.%fZ}"
    return overwrite_table(audience(customers, orders, now, rules), export_path)
