"""Churn scoring for new customers, shared by the batch and streaming jobs.

Callers must filter customers and orders to the lookback window first.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from keeplake.functions.risk import (
    STREAM_RULES,
    RiskRules,
    cancellation_rate,
    experiment_group,
    is_treated,
)
from keeplake.functions.times import HOUR, MINUTE
from keeplake.operators.figures import mark_cancelled, aggregate_order_metrics
from keeplake.operators.skew import lookup_join
from keeplake.schemas import BOOLEAN, DOUBLE, INT, LONG, TEXT, TIMESTAMP, schema

ORDER_COUNTS_SCHEMA = schema(customer_id=LONG, total_orders=LONG)

SCORES_SCHEMA = schema(
    customer_id=LONG,
    name=TEXT,
    registration_time=TIMESTAMP,
    membership_level=TEXT,
    total_orders=LONG,
    unique_products=LONG,
    avg_order_value=DOUBLE,
    total_spent=DOUBLE,
    cancelled_orders=LONG,
    cancellation_rate=DOUBLE,
    first_order_time=TIMESTAMP,
    last_order_time=TIMESTAMP,
    session_duration_hours=DOUBLE,
    minutes_since_last_order=DOUBLE,
    at_risk_customer=INT,
    test_group=TEXT,
    trigger_retention_campaign=BOOLEAN,
)


def select_customer_profiles(customers: DataFrame) -> DataFrame:
    """Select the customer columns included in the analysis output."""
    registration_time = col("created_at").alias("registration_time")
    return customers.select(
        "customer_id", "name", registration_time, "membership_level"
    )


def compute_churn_scores(
    customers: DataFrame,
    orders: DataFrame,
    now: datetime,
    rules: RiskRules = STREAM_RULES,
) -> DataFrame:
    """Compute metrics, risk flag, test group and campaign trigger for each customer with an order.

    ``customers`` must have one row per ID.
    """
    metrics = aggregate_order_metrics(mark_cancelled(orders, rules))
    return _apply_scoring_rules(
        select_customer_profiles(customers).join(metrics, "customer_id"), now, rules
    )


def landed_churn_scores(
    customers: DataFrame,
    orders: DataFrame,
    now: datetime,
    rules: RiskRules = STREAM_RULES,
) -> DataFrame:
    """Compute churn scores for append-only tables, where an ID has one row per update or replay.

    The output schema matches ``compute_churn_scores``. Every customer row is scored, and every
    matching pair of customer and order rows is counted. To avoid a many-to-many join, the additive
    order metrics are multiplied by the number of customer rows.
    """
    additive_columns = ("total_orders", "total_spent", "cancelled_orders")
    metrics = (
        aggregate_order_metrics(mark_cancelled(orders, rules))
        .join(_count_customer_rows(customers), "customer_id")
        .withColumns(
            {name: col(name) * col("customer_rows") for name in additive_columns}
        )
    )
    return _apply_scoring_rules(
        lookup_join(select_customer_profiles(customers), metrics, "customer_id"),
        now,
        rules,
    )


def count_landed_orders(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Return ``total_orders`` per customer ID, counted as in ``landed_churn_scores``."""
    return (
        orders.groupBy("customer_id")
        .agg(count("order_id").alias("order_rows"))
        .join(_count_customer_rows(customers), "customer_id")
        .select(
            "customer_id",
            (col("order_rows") * col("customer_rows")).alias("total_orders"),
        )
    )


def _count_customer_rows(customers: DataFrame) -> DataFrame:
    return customers.groupBy("customer_id").agg(count("*").alias("customer_rows"))


def _apply_scoring_rules(
    metrics: DataFrame, now: datetime, rules: RiskRules
) -> DataFrame:
    at_risk = rules.at_risk(now)
    score_columns = {
        "cancellation_rate": cancellation_rate(),
        "session_duration_hours": rules.span(HOUR),
        "minutes_since_last_order": rules.since_last_order(now, MINUTE),
        "at_risk_customer": at_risk.cast("int"),
        "test_group": experiment_group(),
        "trigger_retention_campaign": at_risk & is_treated(),
    }
    return metrics.withColumns(score_columns).select(SCORES_SCHEMA.fieldNames())
