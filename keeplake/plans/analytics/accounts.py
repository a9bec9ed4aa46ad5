"""Identify accounts linked by a shared card or shipping address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, trim

from keeplake.jobs import job
from keeplake.operators.components import connected_components
from keeplake.operators.skew import find_hot_keys, lookup_join
from keeplake.schemas import CARD_NUMBER
from keeplake.sinks.workspace import materialize
from keeplake.sources import tables


def group_linked_accounts(customers: DataFrame, cards: DataFrame) -> DataFrame:
    """Assign each customer to a group of linked accounts and flag the oldest account per group.

    Card numbers and addresses are reduced to edges between ids before anything is materialized.
    """
    customer_ids = customers.select("customer_id")
    addresses = _select_link_values(customers, "shipping_address")
    payments = _select_link_values(cards, CARD_NUMBER)
    matched_payments = lookup_join(
        payments.distinct(), customer_ids, "customer_id", "semi"
    )
    edges = _build_edges(addresses, addresses).union(
        _build_edges(matched_payments, payments)
    )

    labels = connected_components(edges).withColumnRenamed("node", "customer_id")
    creation_order = struct(col("created_at").isNull(), "created_at", "customer_id")
    groups = materialize(
        customers.join(labels, "customer_id")
        .groupBy("component")
        .agg(
            F.min("customer_id").alias("least"),
            count("*").alias("size"),
            min_by("customer_id", creation_order).alias("oldest"),
        )
    )
    return customer_ids.join(
        lookup_join(labels, groups, "component"), "customer_id", "left"
    ).select(
        "customer_id",
        coalesce("least", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (coalesce("oldest", "customer_id") == col("customer_id")).alias(
            "is_first_account"
        ),
    )


def _select_link_values(df: DataFrame, col_name: str) -> DataFrame:
    return df.select("customer_id", trim(col_name).alias("value")).filter(
        col("value") != ""
    )


def _build_edges(customer_values: DataFrame, sampling_df: DataFrame) -> DataFrame:
    """Link customers sharing a value to their lowest id, giving n edges instead of all pairs."""
    hubs = (
        customer_values.groupBy("value")
        .agg(F.min("customer_id").alias("left"), F.max("customer_id").alias("greatest"))
        .filter(col("left") < col("greatest"))
    )
    joined_df = lookup_join(
        customer_values, hubs, "value", hot=find_hot_keys(sampling_df, "value")
    )
    return joined_df.select("left", col("customer_id").alias("right"))


@job
def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared cards or addresses."""
    customers = tables.shop_customers(spark, data_dir)
    return group_linked_accounts(customers, tables.read_order_cards(spark, data_dir))
