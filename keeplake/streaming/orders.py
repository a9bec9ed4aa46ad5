"""Streaming jobs that upsert, deduplicate and enrich records from the orders topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, sha2, struct, to_json, unhex

from keeplake.functions.risk import experiment_group
from keeplake.functions.values import null_as_false
from keeplake.jobs import job
from keeplake.operators.changes import extract_changes, versions
from keeplake.operators.key_set import KeySet
from keeplake.operators.latest import get_latest_rows
from keeplake.operators.skew import is_broadcastable, lookup_join
from keeplake.reporting import report
from keeplake.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LOG_ORDER,
    LONG,
    ORDERS,
    TEXT,
    Entity,
    schema,
)
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.keyed import KeyedTable
from keeplake.sinks.workspace import cached, materialize
from keeplake.sources import tables
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.base import StreamJob

ENRICHED_ORDERS_SCHEMA = schema(
    msg_partition=INT,
    msg_offset=LONG,
    order_id=LONG,
    customer_id=LONG,
    cost=DOUBLE,
    known_customer=BOOLEAN,
    name=TEXT,
    membership_level=TEXT,
    test_group=TEXT,
)


def open_current_state_table(
    spark: SparkSession, folder: str, entity: Entity
) -> KeyedTable:
    """Return the entity's current-state table, keeping the latest change per key in log order."""
    table_schema = schema(entity.schema, msg_partition=INT, msg_offset=LONG)
    return KeyedTable(
        spark, f"{folder}/{entity.name}", table_schema, [entity.key], LOG_ORDER
    )


class CurrentOrders(StreamJob):
    """Maintains one row per order by applying CDC inserts, updates and deletes."""

    name = "current_orders"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        lake: DataFrame | None = None,
    ):
        super().__init__(spark, folder)
        self.orders = open_current_state_table(spark, self.folder, ORDERS)
        if lake is not None:
            self.orders.start_with(get_latest_rows(lake, ORDERS))

    def transform(self, source: ChangeSource) -> DataFrame:
        return extract_changes(source.decoded(self.spark, [ORDERS]), ORDERS)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read().select(ORDERS.columns)


class DeduplicatedOrderVersions(StreamJob):
    """Deduplicates order versions, regardless of how late a duplicate arrives."""

    name = "distinct_versions"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.orders = BatchTable(spark, f"{self.folder}/orders", ORDERS.schema)

    def transform(self, source: ChangeSource) -> DataFrame:
        # Hash the potentially long text columns to keep the deduplication state small.
        text_hash = unhex(sha2(to_json(struct("product", "description")), 256))
        return (
            versions(source.decoded(self.spark, [ORDERS]), ORDERS)
            .select(*ORDERS.columns, text_hash.alias("texts"))
            # State keys are compared bytewise; adding zero normalizes -0.0 to 0.0.
            .withColumn("cost", col("cost") + 0.0)
            .dropDuplicates(["order_id", "customer_id", "cost", "created_at", "texts"])
            .drop("texts")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # The count also forces evaluation of a replayed batch that the sink would skip, which is
        # required to commit the state.
        with cached(batch_df):
            report(f"batch {batch_id}", new_versions=batch_df.count())
            self.orders.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.orders.read().select(ORDERS.columns)


class EnrichedOrders(StreamJob):
    """Enriches each order version with its customer's name, membership level and test group."""

    name = "enriched_orders"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, customers: DataFrame
    ):
        super().__init__(spark, folder)
        self.customers = customers.select(
            "customer_id", "name", "membership_level", lit(True).alias("known_customer")
        )
        self.orders = BatchTable(spark, f"{self.folder}/orders", ENRICHED_ORDERS_SCHEMA)

    def transform(self, source: ChangeSource) -> DataFrame:
        orders_df = versions(source.decoded(self.spark, [ORDERS]), ORDERS)
        return orders_df.select(*LOG_ORDER, "order_id", "customer_id", "cost")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lookup_df = self.customers
        if not is_broadcastable(lookup_df):
            batch_df = materialize(batch_df)
            if is_broadcastable(batch_df):
                # Filter the lookup table to this batch's customers to avoid shuffling either side.
                lookup_df = materialize(
                    KeySet(batch_df.select("customer_id")).select_from(lookup_df)
                )
        enriched_df = lookup_join(
            batch_df, lookup_df, "customer_id", "left"
        ).withColumns(
            {
                "known_customer": null_as_false("known_customer"),
                "test_group": experiment_group(),
            }
        )
        self.orders.append(
            enriched_df.select(ENRICHED_ORDERS_SCHEMA.fieldNames()), batch_id
        )

    def result(self) -> DataFrame:
        return self.orders.read().select(ENRICHED_ORDERS_SCHEMA.fieldNames())


@job
def stream_upsert_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Bootstrap a current orders table from the lake and merge streaming changes into it."""
    stream = CurrentOrders(spark, output, lake=tables.lake_orders(spark, data_dir))
    return stream.catch_up(StoredLog.in_folder(data_dir))


@job
def stream_drop_resends(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest order versions, dropping duplicates redelivered by the connector."""
    return DeduplicatedOrderVersions(spark, output).catch_up(
        StoredLog.in_folder(data_dir)
    )


@job
def stream_enrich_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Enrich each order message with the customer's name, membership level and test group."""
    stream = EnrichedOrders(
        spark, output, customers=tables.shop_customers(spark, data_dir)
    )
    return stream.catch_up(StoredLog.in_folder(data_dir))
