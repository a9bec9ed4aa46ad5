"""Test physical plan properties that results on small datasets cannot reveal."""

import re

import pytest

from keeplake.jobs import all_jobs
from keeplake.operators.changes import decode_changes
from keeplake.schemas import CARD_NUMBER, ORDERS
from keeplake.sources import tables
from tests.support import get_physical_plan

JOBS = all_jobs()

# Fully lazy jobs: the returned DataFrame's query plan covers all of their work.
LAZY_JOBS = (
    "ab_test_readout",
    "batch_retention",
    "cancellation_delay",
    "cdc_decode_messages",
    "cdc_offset_gaps",
    "cohort_retention",
    "new_customer_orders",
    "order_aggregates",
    "quality_report",
    "reorder_after_cancel",
    "retention_threshold_sweep",
    "retention_with_settings",
    "source_reconciliation",
)


def get_scanned_columns(plan):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", plan)
    return [set(re.findall(r"(\w+):", columns)) for columns in schemas]


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_plan_has_no_cross_joins_python_udfs_or_card_numbers(
    spark, tiny_shop, as_if_huge, name
):
    plan = get_physical_plan(JOBS[name](spark, tiny_shop))
    assert not re.search(f"CartesianProduct|NestedLoop|EvalPython|{CARD_NUMBER}#", plan)


def test_both_scans_push_down_lookback_filter_and_prune_columns(spark, tiny_shop):
    plan = get_physical_plan(JOBS["retention_with_settings"](spark, tiny_shop))
    assert (
        len(re.findall(r"PushedFilters: .*GreaterThanOrEqual\(created_at", plan)) == 2
    )
    assert not {"name", "shipping_address", "cost"} & set().union(
        *get_scanned_columns(plan)
    )


def test_offset_gaps_prunes_message_key_and_value(spark, tiny_shop):
    plan = get_physical_plan(JOBS["cdc_offset_gaps"](spark, tiny_shop))
    assert not {"msg_key", "msg_value"} & set().union(*get_scanned_columns(plan))


def test_filter_on_decoded_field_does_not_reparse_json(spark, tiny_shop):
    changes_df = decode_changes(tables.change_log(spark, tiny_shop), ORDERS).filter(
        "cost > 1"
    )
    plan_nodes = get_physical_plan(changes_df).split("\n\n")
    parse_nodes = [
        node for node in plan_nodes if "from_json" in node and "value_text" in node
    ]
    assert len(parse_nodes) == 1
    assert f"EqualTo(topic,{ORDERS.topic})" in "".join(plan_nodes)
