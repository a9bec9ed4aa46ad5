"""Order CDC jobs: audit trail, cancellation delay, early arrivals and source reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from keeplake.functions.risk import is_cancelled
from keeplake.functions.times import elapsed
from keeplake.functions.values import (
    differing_fields,
    first_matching_label,
    null_as_false,
)
from keeplake.jobs import job
from keeplake.operators.changes import (
    DELETED,
    POSITION,
    decode_changes,
    decode,
    is_about,
    decode_versions,
)
from keeplake.operators.latest import first_by, last_by
from keeplake.operators.ordered import previous, with_window_columns
from keeplake.operators.skew import lookup_join
from keeplake.schemas import CUSTOMERS, LOG_ORDER, ORDERS
from keeplake.sinks.workspace import materialize
from keeplake.sources import tables


def build_audit_trail(order_changes: DataFrame) -> DataFrame:
    """Label each order change as first, update, repeat or delete, and list the changed fields."""
    changes = materialize(order_changes.drop("msg_timestamp"))
    window_columns = {"before": previous(struct(DELETED, *ORDERS.attributes))}
    with_previous = with_window_columns(
        changes, ["order_id"], LOG_ORDER, window_columns
    )
    changed_fields = differing_fields(
        "before", struct(*ORDERS.attributes), ORDERS.attributes
    )
    change_kind = first_matching_label(
        {
            "delete": col(DELETED),
            "first": col("before").isNull() | col("before")[DELETED],
            "repeat": col("changed") == "",
            "update": lit(True),
        }
    )
    return with_previous.withColumn("changed", changed_fields).select(
        *LOG_ORDER,
        "order_id",
        change_kind.alias("change_kind"),
        when(change_kind == "update", col("changed")).alias("changed_fields"),
    )


def find_first_cancellations(order_versions: DataFrame) -> DataFrame:
    """Find each order's first cancellation, and flag whether it was open before or reopened."""
    cancelled = is_cancelled()
    position = struct(*LOG_ORDER)
    details = struct(
        position.alias("position"), "customer_id", "msg_timestamp", "created_at"
    )
    return (
        order_versions.groupBy("order_id")
        .agg(
            F.min(when(cancelled, details)).alias("cancellation"),
            F.min(position).alias("first_position"),
            max_by(cancelled, position).alias("ends_cancelled"),
        )
        .filter(col("cancellation").isNotNull())
        .select(
            "order_id",
            "cancellation.customer_id",
            col("cancellation.msg_timestamp").alias("cancelled_at"),
            elapsed("cancellation.created_at", "cancellation.msg_timestamp").alias(
                "delay_seconds"
            ),
            (col("first_position") < col("cancellation.position")).alias("seen_open"),
            (~col("ends_cancelled")).alias("reopened"),
        )
    )


def find_early_arriving_orders(
    decoded: DataFrame, lake_customers: DataFrame
) -> DataFrame:
    """Find orders that reached the log before their customer, excluding customers in the lake."""
    arrivals = materialize(
        decoded.select("topic", *POSITION, "order_id", "customer_id")
    )
    order_arrivals = materialize(
        first_by(
            arrivals.dropna(subset="order_id").drop("topic"), ["order_id"], LOG_ORDER
        )
        .select(
            "order_id", "customer_id", col("msg_timestamp").alias("order_arrived_at")
        )
        .dropna()
    )
    customer_arrivals = (
        arrivals.filter(is_about(CUSTOMERS))
        .select("customer_id", "msg_timestamp")
        .unionByName(lake_customers.select("customer_id"), allowMissingColumns=True)
        .groupBy("customer_id")
        .agg(
            F.min("msg_timestamp").alias("customer_arrived_at"),
            bool_or(col("msg_timestamp").isNull()).alias("in_lake"),
        )
    )
    customer_known = col("in_lake") | (
        col("customer_arrived_at") <= col("order_arrived_at")
    )
    return (
        lookup_join(order_arrivals, customer_arrivals, "customer_id", "left")
        .filter(~null_as_false(customer_known))
        .select("order_id", "customer_id", "order_arrived_at", "customer_arrived_at")
        .withColumn("wait_seconds", elapsed("order_arrived_at", "customer_arrived_at"))
    )


def reconstruct_current_orders(
    lake_orders: DataFrame, order_changes: DataFrame
) -> DataFrame:
    """Return each order's current state from the change log, falling back to the lake."""
    # Lake rows have a null log position and nulls sort first, so log changes take precedence.
    combined = lake_orders.dropna(subset="order_id").unionByName(
        order_changes.drop("msg_timestamp"), allowMissingColumns=True
    )
    latest = last_by(combined, ["order_id"], [*LOG_ORDER, "processed_at"])
    return latest.filter(~null_as_false(DELETED)).select(ORDERS.columns)


def reconcile_orders(source: DataFrame, captured: DataFrame) -> DataFrame:
    """Return the orders that are missing from either side or have mismatched values."""

    def nest_attributes(orders: DataFrame, alias: str) -> DataFrame:
        return orders.select("order_id", struct(*ORDERS.attributes).alias(alias))

    mismatch_type = first_matching_label(
        {
            "not_captured": col("captured").isNull(),
            "not_in_source": col("source").isNull(),
            "different": col("unequal") != "",
        }
    )
    return (
        nest_attributes(source, "source")
        .join(nest_attributes(captured, "captured"), "order_id", "full")
        .withColumn(
            "unequal", differing_fields("source", "captured", ORDERS.attributes)
        )
        .select(
            "order_id",
            mismatch_type.alias("finding"),
            when(mismatch_type == "different", col("unequal")).alias(
                "differing_fields"
            ),
        )
        .dropna(subset="finding")
    )


@job
def cdc_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the order audit trail that the flattened CDC messages lack."""
    return build_audit_trail(decode_changes(tables.change_log(spark, data_dir), ORDERS))


@job
def cancellation_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the delay from order creation to the first cancellation message."""
    return find_first_cancellations(
        decode_versions(tables.change_log(spark, data_dir), ORDERS)
    )


@job
def orders_before_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that were excluded from the analysis until their customer record arrived."""
    decoded = decode(tables.change_log(spark, data_dir))
    return find_early_arriving_orders(decoded, tables.lake_customers(spark, data_dir))


@job
def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare captured orders with the source table, to find lost inserts, updates and deletes."""
    order_changes = decode_changes(tables.change_log(spark, data_dir), ORDERS)
    captured = reconstruct_current_orders(
        tables.lake_orders(spark, data_dir), order_changes
    )
    return reconcile_orders(tables.shop_orders(spark, data_dir), captured)
