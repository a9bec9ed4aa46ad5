"""Rows read for a small micro-batch must scale with the batch size, not the stored history."""

import pytest

from keeplake.functions.times import MINUTE
from keeplake.schemas import CUSTOMERS, ORDERS
from keeplake.streaming.catalog import STREAMS
from keeplake.timeline import LOG_END
from tests.awkward_shop import customer, make_message, order
from tests.support import MESSAGES_SCHEMA, GrowingLog, to_arrow_table, count_rows_read

SHORT, LONG = 8_000, 80_000

SETTINGS = {
    "customer_totals": {},
    "hourly_product_orders": {},
    "order_sessions": {},
    "sliding_cancel_rate": {},
    "signup_orders": {},
    "idle_signups": {},
    "rule_scoring": {"now": LOG_END},
    "retention": {"now": LOG_END, "full_score": True},
}


def make_order_message(offset, order_id, orders, **fields):
    """Build a synthetic order message. Orders are a minute apart; customer 0 places a third."""
    created_at = LOG_END - (orders - order_id) * MINUTE
    customer_id = order_id // 4 if order_id % 3 else 0
    return make_message(
        ORDERS, offset, created_at, order(order_id, customer_id, created_at, **fields)
    )


@pytest.fixture(scope="module")
def histories():
    def build_history(orders):
        signup_times = {
            n // 4: LOG_END - (orders - n) * MINUTE for n in range(0, orders, 4)
        }
        signups = [
            make_message(CUSTOMERS, n, ts, customer(n, ts))
            for n, ts in signup_times.items()
        ]
        return to_arrow_table(
            [*signups, *(make_order_message(n, n, orders) for n in range(orders))],
            MESSAGES_SCHEMA,
        )

    return {orders: build_history(orders) for orders in (SHORT, LONG)}


@pytest.mark.parametrize("name", SETTINGS)
def test_rows_read_for_order_update_and_insert_do_not_scale_with_history(
    spark, histories, tmp_path, name
):
    def measure_rows_read(orders):
        log = GrowingLog(tmp_path / f"log-{orders}")
        stream = STREAMS[name](
            spark, str(tmp_path / f"output-{orders}"), **SETTINGS[name]
        )
        log.send(histories[orders])
        stream.catch_up(log.source)
        new_order_id = orders + -orders % 3
        log.send(
            [
                make_order_message(orders, 5, orders, cost=1.5),
                make_order_message(orders + 1, new_order_id, orders),
            ]
        )
        return count_rows_read(spark, lambda: stream.catch_up(log.source))

    assert 0 < measure_rows_read(LONG) < 1.5 * measure_rows_read(SHORT)
