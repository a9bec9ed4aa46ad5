"""Test how often validated landing scans a batch, using synthetic valid and malformed messages."""

from keeplake.schemas import CUSTOMERS, ORDERS
from keeplake.sources.tables import read_log
from keeplake.streaming.landing import FULL_ROUTES, Landing
from keeplake.streaming.quarantine import ValidatedLanding, with_quarantine_reason
from tests.awkward_shop import customer, make_message, order
from tests.support import (
    list_data_files,
    get_physical_plan,
    get_logged_values,
    count_rows_read,
    utc,
)

NOON = utc("2025-02-28 12:00")

SIGNUP = make_message(CUSTOMERS, 0, NOON, customer(1, NOON))


def make_order_message(offset, **fields):
    return make_message(ORDERS, offset, NOON, order(7, 1, NOON) | fields)


def test_validation_adds_no_reads_for_valid_batch(spark, log, output):
    log.send([SIGNUP, make_order_message(0)])
    baseline = Landing(spark, routes=FULL_ROUTES)
    validated = ValidatedLanding(spark, output)
    baseline_rows_read = count_rows_read(spark, lambda: baseline.catch_up(log.source))

    assert (
        count_rows_read(spark, lambda: validated.catch_up(log.source))
        == baseline_rows_read
    )
    assert validated.result().collect() == [] and not list_data_files(
        f"{output}/quarantine"
    )


def test_quarantine_reason_parses_json_once_without_extra_generate_node(spark, log):
    log.send([make_order_message(0)])
    plan = get_physical_plan(with_quarantine_reason(read_log(spark, str(log.folder))))
    assert (
        plan.count(") Generate")
        == plan.count("from_json(StructField(payload,MapType")
        == 1
    )


def test_malformed_and_duplicate_messages_are_counted_and_routed_to_one_sink_each(
    spark, log, output, reports
):
    malformed = make_order_message(1) | {"msg_value": b""}
    keyless = make_order_message(2) | {"msg_key": None, "msg_value": None}
    log.send(
        [
            SIGNUP,
            make_order_message(0),
            make_order_message(0),
            malformed,
            malformed,
            keyless,
        ]
    )
    log.send([SIGNUP | {"topic": "shop.other"}])
    log.send([make_order_message(3, cost="dear"), make_order_message(4, order_id=None)])
    log.send([make_order_message(5) | {"msg_value": None}])
    landing = ValidatedLanding(spark, output)
    quarantined_rows = (
        landing.catch_up(log.source).select("msg_offset", "reason").collect()
    )

    reasons = ["not_json", "not_json", "no_key_id", "wrong_type", "no_id"]
    assert sorted(quarantined_rows) == list(zip([1, 1, 2, 3, 4], reasons))
    assert [table.read().count() for table in landing.tables.values()] == [1, 3]
    assert [
        entry for entry in get_logged_values(reports.records) if "quarantined" in entry
    ] == [
        {"customers": 1, "orders": 2, "quarantined": 3},
        {"customers": 0, "orders": 0, "quarantined": 0},
        {"customers": 0, "orders": 0, "quarantined": 2},
        {"customers": 0, "orders": 1, "quarantined": 0},
    ]
