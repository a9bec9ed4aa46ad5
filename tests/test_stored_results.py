"""Test the persisted output and rerun behavior of batch jobs."""

from pathlib import Path

import pytest
from pyspark.sql.functions import col, isnull

from keeplake.functions.times import DAY, HOUR, utc_now
from keeplake.plans.analytics.accounts import linked_accounts
from keeplake.plans.cdc.customers import customers_merge
from keeplake.plans.lake.erasure import lake_customer_erasure
from keeplake.plans.lake.quality import lake_orders_validation
from keeplake.plans.lake.upkeep import (
    lake_backfill_days,
    lake_compaction,
    lake_schema_evolution,
)
from keeplake.plans.retention.from_lake import (
    LINEAGE_COLUMNS,
    lake_retention_full,
    lake_retention_simple,
)
from keeplake.plans.retention.from_source import campaign_audience
from keeplake.plans.retention.replay import retention_hourly_backfill
from keeplake.plans.source.catalog import list_tables, source_tables_load
from keeplake.plans.source.sample_data import sample_orders
from keeplake.sources import tables
from keeplake.timeline import LOG_END, LOG_START
from tests.awkward_shop import CARD_PREFIX, customer, order
from tests.support import (
    assert_same_rows,
    list_data_files,
    records,
    get_logged_values,
    read_stored_bytes,
    write_shop,
)


def test_customers_merge_is_idempotent_for_source_columns(spark, awkward_shop, output):
    first_df, second_df = (
        customers_merge(spark, awkward_shop, output=output) for _ in range(2)
    )
    assert_same_rows(second_df.drop("merge_action"), first_df.drop("merge_action"))


def test_risk_table_stores_each_batch_with_analysis_timestamp(
    spark, shop, output, reports
):
    start_time = utc_now()
    row_count = lake_retention_simple(spark, shop, output=output).count()
    assert get_logged_values(reports.records)[0]["result_rows"] == row_count
    assert len(get_logged_values(reports.records, "row")) == 10

    lake_retention_simple(spark, shop, batch_id=1, output=output)
    lineage_groups = spark.read.parquet(f"{output}/risk").groupBy(*LINEAGE_COLUMNS)
    first_batch, second_batch = records(
        lineage_groups.count().orderBy("processed_batch_id")
    )
    assert first_batch["count"] == second_batch["count"] == row_count
    assert (
        start_time
        <= first_batch["analysis_timestamp"]
        < second_batch["analysis_timestamp"]
    )


@pytest.mark.parametrize("function", [lake_retention_simple, lake_retention_full])
def test_scheduled_runs_append_to_risk_table_and_skip_duplicate_batch_id(
    spark, tiny_shop, output, function
):
    run_times = (LOG_START - DAY, LOG_START)
    row_counts = [
        function(spark, tiny_shop, now=now, output=output).count() for now in run_times
    ]
    risk_df = spark.read.parquet(f"{output}/risk")
    assert sorted(risk_df.groupBy("processed_batch_id").count().collect()) == list(
        enumerate(row_counts)
    )

    files = list_data_files(output)
    function(spark, tiny_shop, batch_id=0, output=output)
    assert list_data_files(output) == files


def test_backfill_rerun_on_changed_input_matches_fresh_run(spark, tmp_path, output):
    customers = [customer(n, LOG_END - 3 * n * DAY) for n in (1, 2)]
    orders = [order(n, n, LOG_END - 3 * n * DAY) for n in (1, 2)]
    for num_orders in (2, 1):
        shop = write_shop(
            tmp_path / f"{num_orders}",
            shop_customers=customers,
            shop_orders=orders[:num_orders],
        )
        rerun_df = retention_hourly_backfill(spark, shop, output=output)
    assert spark.read.parquet(f"{output}/hourly_risk").count() == 24
    assert_same_rows(rerun_df, retention_hourly_backfill(spark, shop))


def test_sample_orders_handle_extreme_customer_ids(spark, tmp_path):
    customers = [customer(n, LOG_END) for n in (2**62, 2**63 - 1, -(2**63))]
    orders = records(
        sample_orders(spark, write_shop(tmp_path / "huge", shop_customers=customers))
    )
    assert len({row["customer_id"] for row in orders}) == 3
    assert len({row["order_id"] for row in orders} - {None}) == len(orders)


def test_campaign_audience_writes_one_export_per_timestamp(spark, tiny_shop, output):
    for now in (LOG_END - HOUR, LOG_END, LOG_END):
        campaign_audience(spark, tiny_shop, now=now, output=output)
    assert len(list(Path(output, "audience").iterdir())) == 2


def test_union_of_valid_and_rejected_orders_matches_input(spark, awkward_shop, output):
    rejected_df = lake_orders_validation(spark, awkward_shop, output=output).drop(
        "broken_rules"
    )
    valid_df = spark.read.parquet(f"{output}/valid_orders")
    assert_same_rows(
        valid_df.union(rejected_df), tables.lake_orders(spark, awkward_shop)
    )


def test_erasure_removes_only_rows_of_deleted_customers(spark, awkward_shop, output):
    erasure_report = records(lake_customer_erasure(spark, awkward_shop, output=output))
    is_retained = ~col("customer_id").isin(
        [row["customer_id"] for row in erasure_report]
    )
    lakes = (
        tables.read_lake_tables(spark, folder)
        for folder in (awkward_shop, f"{output}/erased")
    )
    for before_df, after_df in zip(*lakes):
        assert_same_rows(
            after_df, before_df.filter(is_retained | isnull("customer_id"))
        )


def test_loaded_tables_are_listed_and_can_be_queried_by_name(spark, tiny_shop):
    source_tables_load(spark, tiny_shop, database="listed")
    assert list_tables(spark, "listed") == ["customers", "orders"]
    assert_same_rows(
        spark.sql("SELECT * FROM listed.orders"), tables.shop_orders(spark, tiny_shop)
    )


def test_linked_accounts_persists_no_card_numbers(
    spark, awkward_shop, as_if_huge, shared_folder
):
    linked_accounts(spark, awkward_shop).count()
    assert list_data_files(shared_folder)
    assert CARD_PREFIX.encode() not in read_stored_bytes(shared_folder)
