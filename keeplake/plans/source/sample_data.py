"""Synthetic customers and orders for running the jobs without real personal data.

Every value is derived from a hash of the seed and the row ID, so the output is deterministic
regardless of partitioning or task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    date_sub,
    explode,
    get,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    try_add,
    try_multiply,
    when,
    xxhash64,
)

from keeplake.functions.risk import CANCEL_SPELLINGS
from keeplake.functions.times import MICROSECOND, at, to_epoch_micros, utc_date
from keeplake.jobs import job
from keeplake.operators.changes import decode_versions
from keeplake.plans.cdc.messages import build_snapshot_messages
from keeplake.plans.source.inserts import get_max_id
from keeplake.reporting import report
from keeplake.schemas import CUSTOMERS, MEMBERSHIP_LEVELS, ORDERS
from keeplake.sinks.files import Folder
from keeplake.sinks.plain import write_parquet
from keeplake.sources import tables

_FIRST_NAMES = ("Anvo", "Belrin", "Cirsa", "Dolmar", "Eskil", "Farun", "Gwenna")
_LAST_NAMES = ("Halvorn", "Istrel", "Jundal", "Korvane", "Lumet")
_STREETS = ("Alder Quay", "Brine Lane", "Copper Rise", "Dune Walk", "Ember Court")
_PRODUCTS = ("desk lamp", "floor mat", "hand mixer", "rain jacket", "wall clock")

# Inclusive ranges for customer age in days and order cost in cents.
_AGE_DAYS = (7_000, 25_000)
_COST_CENTS = (1_000, 50_000)

_MAX_ORDERS_PER_CUSTOMER = 5

# Maximum delay between a customer's registration and their orders.
SHOPPING_DURATION = timedelta(seconds=45)


def generate_customers(registrations_df: DataFrame, seed: int = 0) -> DataFrame:
    """Generate synthetic customer attributes for each ``customer_id`` and ``created_at``."""

    def random_choice(salt: str, choices: Sequence[str]) -> Column:
        return _random_choice(seed, "customer_id", salt, choices)

    age_days = _random_int(seed, "customer_id", "age", *_AGE_DAYS).cast("int")
    house_number = _random_int(seed, "customer_id", "house", 1, 999_999)
    return registrations_df.select(
        "customer_id",
        concat_ws(
            " ",
            random_choice("first", _FIRST_NAMES),
            random_choice("last", _LAST_NAMES),
        ).alias("name"),
        date_sub(utc_date("created_at"), age_days).alias("birthday"),
        random_choice("level", MEMBERSHIP_LEVELS).alias("membership_level"),
        concat_ws(" ", house_number, random_choice("street", _STREETS)).alias(
            "shipping_address"
        ),
        "created_at",
    )


def generate_orders(
    registrations_df: DataFrame, seed: int = 0, cancel_rate: float = 0.2
) -> DataFrame:
    """Generate one to five orders per ``customer_id``, placed shortly after its ``created_at``."""
    max_index = _random_int(
        seed, "customer_id", "orders", 0, _MAX_ORDERS_PER_CUSTOMER - 1
    )
    serial_id = try_add(
        try_multiply("customer_id", lit(_MAX_ORDERS_PER_CUSTOMER)), "number"
    )
    # Fall back to a hash when the serial ID overflows.
    order_id = coalesce(serial_id, xxhash64("customer_id", "number"))
    product = _random_choice(seed, "order_id", "product", _PRODUCTS)
    is_cancelled = (
        _random_int(seed, "order_id", "cancel", 0, 999_999) < cancel_rate * 1_000_000
    )
    status = when(
        is_cancelled, _random_choice(seed, "order_id", "spelling", CANCEL_SPELLINGS)
    )
    delay_micros = _random_int(
        seed, "order_id", "wait", 0, SHOPPING_DURATION // MICROSECOND
    )
    return (
        registrations_df.withColumn("number", explode(sequence(lit(0), max_index)))
        .withColumn("order_id", order_id)
        .select(
            "order_id",
            "customer_id",
            product.alias("product"),
            (_random_int(seed, "order_id", "cost", *_COST_CENTS) / 100).alias("cost"),
            concat_ws(", ", product, status.otherwise("placed")).alias("description"),
            timestamp_micros(to_epoch_micros("created_at") + delay_micros).alias(
                "created_at"
            ),
        )
    )


def append_synthetic_messages(
    spark: SparkSession,
    log_path: str,
    num_customers: int,
    now: datetime,
    seed: int = 0,
    cancel_rate: float = 0.2,
) -> None:
    """Append CDC messages for ``num_customers`` new customers and their recent orders to a log.

    Customer IDs continue from the highest in the log, which should contain only synthetic messages.
    """
    Folder(spark, log_path).create()
    first_id = (
        get_max_id(
            decode_versions(tables.read_log(spark, log_path), CUSTOMERS), CUSTOMERS
        )
        + 1
    )
    registrations_df = spark.range(first_id, first_id + num_customers).select(
        col("id").alias("customer_id"), at(now - SHOPPING_DURATION).alias("created_at")
    )
    customer_messages_df = build_snapshot_messages(
        generate_customers(registrations_df, seed), CUSTOMERS, now
    )
    order_messages_df = build_snapshot_messages(
        generate_orders(registrations_df, seed, cancel_rate), ORDERS, now
    )
    write_parquet(
        customer_messages_df.union(order_messages_df).hint("rebalance"),
        log_path,
        mode="append",
    )
    report(f"appended to {log_path}", customers=num_customers, first_id=first_id)


def _random_int(seed: int, id_column: str, salt: str, low: int, high: int) -> Column:
    return low + pmod(xxhash64(lit(seed), lit(salt), id_column), lit(high - low + 1))


def _random_choice(
    seed: int, id_column: str, salt: str, choices: Sequence[str]
) -> Column:
    index = _random_int(seed, id_column, salt, 0, len(choices) - 1)
    return get(lit(list(choices)), index.cast("int"))


@job
def sample_customers(spark: SparkSession, data_dir: str, *, seed: int = 0) -> DataFrame:
    """Generate a synthetic record for each customer, keeping the real ID and sign-up time."""
    return generate_customers(tables.shop_customers(spark, data_dir), seed)


@job
def sample_orders(
    spark: SparkSession, data_dir: str, *, seed: int = 0, cancel_rate: float = 0.2
) -> DataFrame:
    """Generate synthetic orders for each customer with the given cancellation rate."""
    return generate_orders(tables.shop_customers(spark, data_dir), seed, cancel_rate)
