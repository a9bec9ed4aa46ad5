"""Cancellation analytics: keyword coverage, top cancelled products and follow-up orders."""

from __future__ import annotations

import string
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    date_sub,
    desc,
    inline,
    lit,
    row_number,
    struct,
    translate,
    weekday,
    when,
)

from keeplake.functions.risk import (
    CANCEL_SPELLINGS,
    STREAM_RULES,
    cancelled_share,
    is_cancelled,
)
from keeplake.functions.times import elapsed, to_epoch_micros, utc_date, is_in_interval
from keeplake.functions.values import first_matching_label, null_as_false
from keeplake.jobs import job
from keeplake.operators.ordered import previous, with_window_columns
from keeplake.sources import tables


def count_cancellation_keywords(orders: DataFrame) -> DataFrame:
    """Count orders by the first cancellation keyword category that their description matches."""
    description = col("description")
    # Lowercase ASCII only, so that Unicode look-alike characters do not match.
    lowercased = translate(description, string.ascii_uppercase, string.ascii_lowercase)
    category = first_matching_label(
        {
            "no_description": description.isNull(),
            **{
                spelling: description.contains(spelling)
                for spelling in CANCEL_SPELLINGS
            },
            "none": ~lowercased.contains("cancel"),
            "other_case": is_cancelled(description=lowercased),
            "other_cancel": lit(True),
        }
    )
    category_stats = orders.groupBy(category.alias("wording")).agg(
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customer_count"),
        F.sum("cost").alias("total_cost"),
    )
    # There are at most six categories, so collecting them into one array is safe.
    category_rows = collect_list(struct("*")).alias("lines")
    return (
        category_stats.agg(category_rows, F.sum("order_count").alias("all"))
        .select(inline("lines"), "all")
        .withColumn("order_share", col("order_count") / col("all"))
        .drop("all")
    )


def get_top_cancelled_products(orders: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` products by number of cancelled orders in each UTC week."""
    order_date = utc_date("created_at")
    cancelled = is_cancelled()
    rank_window = Window.partitionBy("week_start").orderBy(
        desc("cancelled_orders"), "product"
    )
    return (
        orders.dropna(subset=["product", "created_at"])
        .groupBy(
            date_sub(order_date, weekday(order_date)).alias("week_start"), "product"
        )
        .agg(
            count_if(cancelled).alias("cancelled_orders"),
            count("*").alias("total_orders"),
            count_distinct(when(cancelled, col("customer_id"))).alias(
                "cancelling_customers"
            ),
        )
        .filter(col("cancelled_orders") > 0)
        .select(
            "week_start",
            row_number().over(rank_window).alias("product_rank"),
            "product",
            "cancelled_orders",
            "total_orders",
            cancelled_share().alias("cancelled_share"),
            "cancelling_customers",
        )
        .filter(col("product_rank") <= top)
    )


def find_follow_up_orders(orders: DataFrame, session: timedelta) -> DataFrame:
    """Match each cancellation to the customer's next non-cancelled order in the session, if any."""
    flagged_orders = orders.dropna(subset="created_at").select(
        "order_id",
        "customer_id",
        "product",
        "created_at",
        (~is_cancelled()).alias("kept"),
    )
    # Sort by time descending, with cancellations first on ties. The nearest preceding non-cancelled
    # row is then the earliest strictly later order, with ties broken by the lowest order id.
    desc_keys = {
        "countdown": -to_epoch_micros("created_at"),
        "falling_id": bitwise_not("order_id"),
    }
    non_cancelled_order = when(col("kept"), struct("order_id", "product", "created_at"))
    with_next_order = with_window_columns(
        flagged_orders.withColumns(desc_keys),
        ["customer_id"],
        ["countdown", "kept", "falling_id"],
        {"next": previous(non_cancelled_order)},
    )
    in_session = is_in_interval("next.created_at", "created_at", session)
    return with_next_order.filter(~col("kept")).select(
        "order_id",
        "customer_id",
        when(in_session, col("next.order_id")).alias("next_order_id"),
        when(in_session, elapsed("created_at", "next.created_at")).alias("gap_seconds"),
        when(in_session, null_as_false(col("product") == col("next.product"))).alias(
            "same_product"
        ),
    )


@job
def cancel_wording_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many orders each cancellation spelling matches, and how many both miss."""
    return count_cancellation_keywords(tables.shop_orders(spark, data_dir))


@job
def top_cancelled_products(
    spark: SparkSession, data_dir: str, *, top: int = 10
) -> DataFrame:
    """List the most cancelled products per week."""
    return get_top_cancelled_products(tables.shop_orders(spark, data_dir), top)


@job
def reorder_after_cancel(
    spark: SparkSession, data_dir: str, *, session: timedelta = STREAM_RULES.span_limit
) -> DataFrame:
    """Find the order after each cancellation, to distinguish lost orders from replaced ones."""
    return find_follow_up_orders(tables.shop_orders(spark, data_dir), session)
