"""Churn rules for cancellation detection, risk scoring and campaign group assignment."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from keeplake.functions.times import SECOND, TimestampLike, elapsed, floor_to_period
from keeplake.functions.values import (
    ColumnOrName,
    all_of,
    any_of,
    column,
    null_as_false,
    is_finite,
)

# An order counts as cancelled if its description contains any of these spellings.
CANCEL_SPELLINGS = ("cancelled", "canceled")

# The two arms of the campaign experiment.
CONTROL = "control"
TREATMENT = "treatment"


def is_cancelled(
    spellings: Iterable[str] = CANCEL_SPELLINGS,
    description: ColumnOrName = "description",
) -> Column:
    """Check whether the description contains any of ``spellings`` (case-sensitive). Never null."""
    return null_as_false(
        any_of(column(description).contains(word) for word in spellings)
    )


def amount_paid(cost: ColumnOrName = "cost") -> Column:
    """Return the cost if it counts as revenue (finite and positive), otherwise 0."""
    return when(is_finite(cost) & (column(cost) > 0), column(cost)).otherwise(0.0)


def is_treated(customer_id: ColumnOrName = "customer_id") -> Column:
    """Check whether the customer is in the treatment group (odd IDs, including negative ones)."""
    return column(customer_id) % 2 != 0


def experiment_group(customer_id: ColumnOrName = "customer_id") -> Column:
    """Return the name of the customer's experiment group, or null for a null ID."""
    treated = is_treated(customer_id)
    return when(treated, TREATMENT).when(~treated, CONTROL)


def cancelled_share() -> Column:
    """Return the ratio of cancelled orders to total orders, or null if there are no orders."""
    return try_divide("cancelled_orders", "total_orders")


def cancellation_rate() -> Column:
    """Return the cancellation rate as a whole percentage, or null if there are no orders."""
    return F.round(cancelled_share() * 100)


@dataclass(frozen=True)
class RiskRules:
    """Configuration for churn risk scoring.

    A new customer is at risk after a short, very recent burst of orders with few distinct products
    and a high cancellation rate. The methods return expressions over the columns computed by
    ``keeplake.operators.figures.aggregate_order_metrics``.
    """

    lookback: timedelta = timedelta(hours=24)
    min_orders: int = 2
    span_limit: timedelta = timedelta(hours=2)
    cancel_share_above: float = 0.3
    product_limit: int = 3
    recency_limit: timedelta = timedelta(seconds=60)
    spellings: tuple[str, ...] = CANCEL_SPELLINGS
    whole_seconds: bool = True

    def cancelled(self) -> Column:
        return is_cancelled(self.spellings)

    def clock(self, timestamp: TimestampLike) -> TimestampLike:
        """Truncate the timestamp to seconds if ``whole_seconds`` is set."""
        return floor_to_period(timestamp, SECOND) if self.whole_seconds else timestamp

    def span(self, unit: timedelta = SECOND) -> Column:
        """Return the time between the first and last orders."""
        return elapsed(
            self.clock("first_order_time"), self.clock("last_order_time"), unit
        )

    def since_last_order(self, now: TimestampLike, unit: timedelta = SECOND) -> Column:
        return elapsed(self.clock("last_order_time"), self.clock(now), unit)

    def tests(self, now: TimestampLike) -> dict[str, Column]:
        """Return the five rule conditions by name, treating null results as false."""
        conditions = {
            "orders": col("total_orders") >= self.min_orders,
            "session": self.span() < self.span_limit.total_seconds(),
            "cancellations": cancelled_share() > self.cancel_share_above,
            "products": col("unique_products") < self.product_limit,
            "recency": self.since_last_order(now) < self.recency_limit.total_seconds(),
        }
        return {
            name: null_as_false(condition) for name, condition in conditions.items()
        }

    def at_risk(self, now: TimestampLike) -> Column:
        return all_of(self.tests(now).values())

    def at_risk_on_last_order(self) -> Column:
        """Check whether the customer was at risk as of their last order."""
        return self.at_risk("last_order_time")


# Rules for streaming risk scoring.
STREAM_RULES = RiskRules()

# Rules for the scheduled batch query: a single spelling and sub-second timestamp precision.
BATCH_RULES = RiskRules(spellings=("cancelled",), whole_seconds=False)
