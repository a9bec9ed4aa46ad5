"""Order activity relative to customer registration: the first day and the following week."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, when

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.functions.times import shift_timestamp, is_in_interval
from keeplake.operators.figures import mark_cancelled, aggregate_order_metrics
from keeplake.operators.skew import HotKeys, lookup_join

FIRST_DAY = timedelta(hours=24)

# A returning customer orders after their first day and within this interval of registration.
RETURN_HORIZON = timedelta(days=8)


def with_registration(
    orders: DataFrame, customers: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Add ``registration_time`` by an inner join to ``customers``, which must be unique by id."""
    registrations = customers.select(
        "customer_id", col("created_at").alias("registration_time")
    )
    return lookup_join(orders, registrations.dropna(), "customer_id", hot=hot)


def on_first_day() -> Column:
    """Check whether an order falls in the 24 hours starting at registration (end exclusive)."""
    return is_in_interval("created_at", "registration_time", FIRST_DAY)


def after_first_day() -> Column:
    return col("created_at") >= shift_timestamp("registration_time", FIRST_DAY)


def aggregate_first_day_metrics(
    customers: DataFrame, orders: DataFrame, rules: RiskRules = STREAM_RULES
) -> DataFrame:
    """Compute each customer's first-day order metrics and a ``returned`` flag.

    Customers without a first-day order are omitted. Both results come from a single pass: later
    orders have their fields set to null, so the metrics ignore them.
    """
    is_first_day = on_first_day()
    flagged_orders = mark_cancelled(orders, rules)
    value_cols = [name for name in flagged_orders.columns if name != "customer_id"]
    masked_orders = (
        with_registration(flagged_orders, customers)
        .filter(is_in_interval("created_at", "registration_time", RETURN_HORIZON))
        .select(
            "customer_id",
            *(when(is_first_day, col(name)).alias(name) for name in value_cols),
        )
    )
    returned = bool_or(col("created_at").isNull()).alias("returned")
    return aggregate_order_metrics(masked_orders, [returned]).filter(
        col("first_order_time").isNotNull()
    )
