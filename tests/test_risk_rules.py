"""Test boundary conditions of the churn rules against manually calculated results."""

import pytest

from keeplake.functions.risk import BATCH_RULES, STREAM_RULES
from keeplake.functions.times import DAY, HOUR, MICROSECOND, MINUTE, SECOND
from keeplake.plans.retention.from_source import compute_risk_flags
from keeplake.plans.retention.score import landed_churn_scores
from keeplake.schemas import CUSTOMERS, ORDERS
from tests.awkward_shop import customer, order
from tests.support import frame, records, utc

NOW = utc("2025-03-01")

CANCELLED = {"description": "cancelled"}
SHIPPED = {"description": "shipped"}

# Case name -> (customer's orders, expected streaming risk flag, expected batch risk flag).
CASES = {
    "two orders, one cancelled": ([CANCELLED, SHIPPED], 1, 1),
    "a single order": ([CANCELLED], 0, 0),
    "exactly 30 percent cancelled": ([CANCELLED] * 3 + [SHIPPED] * 7, 0, 0),
    "a third cancelled": ([CANCELLED, SHIPPED, {"description": None}], 1, 1),
    "the other spelling": ([{"description": "was canceled"}, SHIPPED], 1, 0),
    "upper case": ([{"description": "Cancelled"}, SHIPPED], 0, 0),
    "two products and none": (
        [CANCELLED | {"product": p} for p in ("a", "b", None)],
        1,
        1,
    ),
    "three products": ([CANCELLED | {"product": p} for p in ("a", "A", "a ")], 0, 0),
    "two hours long": ([CANCELLED, SHIPPED | {"created_at": NOW - 2 * HOUR}], 0, 0),
    "two hours once floored": (
        [CANCELLED, SHIPPED | {"created_at": NOW - 2 * HOUR + MICROSECOND}],
        0,
        1,
    ),
    "a minute ago": ([CANCELLED | {"created_at": NOW - MINUTE}] * 2, 0, 0),
    "59 seconds ago": ([CANCELLED | {"created_at": NOW - 59 * SECOND}] * 2, 1, 1),
    "a minute ago once floored": (
        [CANCELLED | {"created_at": NOW - 59.5 * SECOND}] * 2,
        0,
        1,
    ),
    "in the future": ([CANCELLED | {"created_at": NOW + HOUR}] * 2, 1, 1),
    "without times": ([CANCELLED | {"created_at": None}] * 2, 0, 0),
}


@pytest.mark.parametrize(("rules", "answer"), [(STREAM_RULES, 1), (BATCH_RULES, 2)])
def test_risk_flags_at_rule_boundaries(spark, rules, answer):
    customers = [customer(customer_id, NOW - DAY) for customer_id in range(len(CASES))]
    orders = [
        order(0, customer_id, NOW) | overrides
        for customer_id, case in enumerate(CASES.values())
        for overrides in case[0]
    ]
    flags_df = compute_risk_flags(
        frame(spark, customers, CUSTOMERS.schema),
        frame(spark, orders, ORDERS.schema),
        NOW,
        rules,
    )
    actual = [
        row["at_risk_customer"] for row in records(flags_df.orderBy("customer_id"))
    ]
    assert dict(zip(CASES, actual)) == {
        name: case[answer] for name, case in CASES.items()
    }


def test_duplicate_landed_customer_rows_are_each_scored_and_counted(spark):
    customers = [
        customer(-3, NOW - HOUR, membership_level=level) for level in ("free", "pro")
    ]
    orders = [
        order(
            1, -3, NOW - 30 * MINUTE - 30 * SECOND, product="a", cost=10.0, **CANCELLED
        ),
        order(2, -3, NOW - 30 * SECOND, product="a", cost=20.0),
        order(None, -3, NOW - MINUTE, product="b"),
    ]
    scores_df = landed_churn_scores(
        frame(spark, customers, CUSTOMERS.schema),
        frame(spark, orders, ORDERS.schema),
        NOW,
    )
    assert records(scores_df.orderBy("membership_level")) == [
        {
            "customer_id": -3,
            "name": None,
            "registration_time": NOW - HOUR,
            "membership_level": level,
            "total_orders": 4,
            "unique_products": 2,
            "avg_order_value": 15.0,
            "total_spent": 60.0,
            "cancelled_orders": 2,
            "cancellation_rate": 50.0,
            "first_order_time": NOW - 30 * MINUTE - 30 * SECOND,
            "last_order_time": NOW - 30 * SECOND,
            "session_duration_hours": 0.5,
            "minutes_since_last_order": 0.5,
            "at_risk_customer": 1,
            "test_group": "treatment",
            "trigger_retention_campaign": True,
        }
        for level in ("free", "pro")
    ]
