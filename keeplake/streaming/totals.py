"""Incremental aggregates over each order's effective version, which a later message may replace.

A maximum or an infinite amount cannot be retracted by subtraction, so these aggregates are
recomputed. To keep that cheap, orders are pre-aggregated into subtotals per block of order IDs: a
batch reads only the orders in the affected blocks, however many a customer or an hour has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnull, lit, shiftright, when

from keeplake.functions.risk import is_cancelled
from keeplake.functions.times import HOUR, period_number, period_start
from keeplake.jobs import job
from keeplake.operators.changes import extract_changes, versions
from keeplake.operators.key_set import KeySet, null_safe_semi_join
from keeplake.operators.latest import first_by
from keeplake.schemas import (
    BOOLEAN,
    DOUBLE,
    INT,
    LOG_ORDER,
    LONG,
    ORDERS,
    TEXT,
    TIMESTAMP,
    schema,
)
from keeplake.sinks.keyed import KeyedTable
from keeplake.sinks.workspace import materialize
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.base import StreamJob

# Each block covers 2**BLOCK_BITS consecutive order IDs.
BLOCK_BITS = 11

_ORDER_KEYS = ("block", "order_id")
_PLACED_ORDER_SCHEMA = schema(
    block=LONG,
    order_id=LONG,
    msg_partition=INT,
    msg_offset=LONG,
    product=TEXT,
    cost=DOUBLE,
)

CUSTOMER_TOTALS_SCHEMA = schema(
    customer_id=LONG,
    total_orders=LONG,
    cancelled_orders=LONG,
    unique_products=LONG,
    total_spent=DOUBLE,
    last_order_time=TIMESTAMP,
)


def _block() -> Column:
    return shiftright("order_id", BLOCK_BITS)


class CustomerTotals(StreamJob):
    """Maintains order totals per customer, with retractions for updates, reassignments and deletes.

    Each customer has a subtotal row per block and an order count row (with a null block) per
    product. The counts can be retracted exactly, and give the number of distinct products left.
    """

    name = "customer_totals"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        orders_schema = schema(
            _PLACED_ORDER_SCHEMA,
            customer_id=LONG,
            cancelled=BOOLEAN,
            created_at=TIMESTAMP,
        )
        key_schema = schema(customer_id=LONG, block=LONG, product=TEXT)
        subtotals_schema = schema(
            key_schema, orders=LONG, cancelled=LONG, spent=DOUBLE, last=TIMESTAMP
        )
        self.orders = KeyedTable(
            spark, f"{self.folder}/orders", orders_schema, _ORDER_KEYS, LOG_ORDER
        )
        self.subtotals = KeyedTable(
            spark, f"{self.folder}/subtotals", subtotals_schema, key_schema.fieldNames()
        )
        self.totals = KeyedTable(
            spark, f"{self.folder}/totals", CUSTOMER_TOTALS_SCHEMA, ["customer_id"]
        )

    def transform(self, source: ChangeSource) -> DataFrame:
        return (
            extract_changes(source.decoded(self.spark, [ORDERS]), ORDERS)
            .withColumns({"block": _block(), "cancelled": is_cancelled()})
            .drop("description")
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.merge(batch_df, batch_id)
        affected_groups = self.orders.touched_groups(["block", "customer_id"], batch_id)
        before_df, after_df = (
            orders.dropna(subset="customer_id") for orders in affected_groups
        )
        if self.subtotals.is_blank(before=batch_id):
            self.subtotals.merge(self._summed(self._shares(after_df)), batch_id)
            self.totals.merge(self._totals_of(self.subtotals.read()), batch_id)
            return
        retractions = self._shares(before_df).select(
            *self.subtotals.keys, when(isnull("block"), -1).otherwise(0).alias("orders")
        )
        updates = materialize(self._summed(self._shares(after_df), retractions))
        affected_customers = KeySet(updates.select("customer_id"))
        previous_subtotals = materialize(
            self.subtotals.read(affected_customers, before=batch_id)
        )
        product_counts = null_safe_semi_join(
            previous_subtotals.filter(isnull("block")),
            updates.select(self.subtotals.keys),
        )
        self.subtotals.replace(
            updates,
            self._summed(updates, product_counts).filter("orders > 0"),
            batch_id,
        )
        totals = self._totals_of(self.subtotals.read(affected_customers))
        self.totals.replace(affected_customers.keys, totals, batch_id)

    def result(self) -> DataFrame:
        return self.totals.read()

    def _shares(self, orders: DataFrame) -> DataFrame:
        """Return each order's contributions to its block subtotal and its product count."""
        by_block = col("by_block")
        return (
            orders.withColumn("by_block", explode(lit([True, False])))
            .filter(by_block | col("product").isNotNull())
            .select(
                "customer_id",
                when(by_block, col("block")).alias("block"),
                when(~by_block, col("product")).alias("product"),
                lit(1).alias("orders"),
                when(by_block, col("cancelled").cast("int")).alias("cancelled"),
                when(by_block, col("cost")).alias("spent"),
                when(by_block, col("created_at")).alias("last"),
            )
        )

    def _summed(
        self, contributions: DataFrame, extra_df: DataFrame | None = None
    ) -> DataFrame:
        if extra_df is not None:
            contributions = contributions.unionByName(
                extra_df, allowMissingColumns=True
            )
        sums = (F.sum(name).alias(name) for name in ("orders", "cancelled", "spent"))
        return contributions.groupBy(self.subtotals.keys).agg(
            *sums, F.max("last").alias("last")
        )

    def _totals_of(self, subtotals: DataFrame) -> DataFrame:
        return subtotals.groupBy(self.totals.keys).agg(
            F.sum(when(col("block").isNotNull(), col("orders"))).alias("total_orders"),
            F.sum("cancelled").alias("cancelled_orders"),
            count("product").alias("unique_products"),
            F.sum("spent").alias("total_spent"),
            F.max("last").alias("last_order_time"),
        )


class HourlyProductOrders(StreamJob):
    """Maintains order counts per order hour and product, using the first version of each order."""

    name = "hourly_product_orders"

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        orders_schema = schema(_PLACED_ORDER_SCHEMA, hour=LONG)
        group_keys = ["hour", "product"]
        hourly_schema = schema(
            hour=LONG,
            product=TEXT,
            order_count=LONG,
            total_cost=DOUBLE,
            max_cost=DOUBLE,
        )
        subtotals_schema = schema(hourly_schema, block=LONG)
        self.orders = KeyedTable(
            spark,
            f"{self.folder}/orders",
            orders_schema,
            _ORDER_KEYS,
            LOG_ORDER,
            winner=first_by,
        )
        self.subtotals = KeyedTable(
            spark, f"{self.folder}/subtotals", subtotals_schema, [*group_keys, "block"]
        )
        self.hours = KeyedTable(
            spark, f"{self.folder}/hours", hourly_schema, group_keys
        )

    def transform(self, source: ChangeSource) -> DataFrame:
        orders = versions(source.decoded(self.spark, [ORDERS]), ORDERS)
        bucket_columns = {"block": _block(), "hour": period_number("created_at", HOUR)}
        return orders.withColumns(bucket_columns).select(self.orders.columns)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.orders.merge(batch_df, batch_id)
        before_df, after_df = self.orders.touched_groups(self.subtotals.keys, batch_id)
        order_metrics = {
            "order_count": lit(1),
            "total_cost": col("cost"),
            "max_cost": col("cost"),
        }
        subtotals = _aggregate_totals(
            after_df.dropna(subset="hour").withColumns(order_metrics),
            self.subtotals.keys,
        )
        self.subtotals.replace(before_df, subtotals, batch_id)
        if self.hours.is_blank(before=batch_id):
            self.hours.merge(
                _aggregate_totals(self.subtotals.read(), self.hours.keys), batch_id
            )
            return
        affected_groups = KeySet(
            self.subtotals.merged_by(batch_id).select(self.hours.keys)
        )
        self.hours.replace(
            affected_groups.keys,
            _aggregate_totals(self.subtotals.read(affected_groups), self.hours.keys),
            batch_id,
        )

    def result(self) -> DataFrame:
        hour_start = period_start(col("hour"), HOUR).alias("hour_start")
        return self.hours.read().select(hour_start, "*").drop("hour")


def _aggregate_totals(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(keys).agg(
        F.sum("order_count").alias("order_count"),
        F.sum("total_cost").alias("total_cost"),
        F.max("max_cost").alias("max_cost"),
    )


@job
def stream_customer_totals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Maintain order totals per customer, adjusting for updated, reassigned and deleted orders."""
    return CustomerTotals(spark, output).catch_up(StoredLog.in_folder(data_dir))


@job
def stream_hourly_product_orders(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Aggregate order count and value per product and order hour, including late arrivals."""
    return HourlyProductOrders(spark, output).catch_up(StoredLog.in_folder(data_dir))
