"""Lake data quality checks: source constraints, duplicates and ingestion lag."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    length,
    lit,
    when,
)

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.functions.times import HOUR, elapsed, floor_to_period
from keeplake.functions.values import all_matching_labels, null_as_zero, explode_records
from keeplake.jobs import job
from keeplake.operators.quantiles import compute_distribution, quantile_aggregates
from keeplake.operators.skew import lookup_join
from keeplake.schemas import MAX_LENGTH, MEMBERSHIP_LEVELS
from keeplake.sinks.plain import overwrite_table
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables


def build_constraint_report(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count the lake rows that violate each source database constraint."""
    customer_rules = {
        "customers_null_key": count_if(col("customer_id").isNull()),
        "customers_duplicate_key": _count_duplicates("customer_id"),
        "customers_long_name": count_if(_exceeds_max_length("name")),
        "customers_long_level": count_if(_exceeds_max_length("membership_level")),
        "customers_unknown_level": count_if(
            ~col("membership_level").isin(*MEMBERSHIP_LEVELS)
        ),
    }
    order_rules = {
        "orders_null_key": count_if(col("order_id").isNull()),
        "orders_duplicate_key": _count_duplicates("order_id"),
        "orders_null_customer": count_if(col("customer_id").isNull()),
        "orders_long_product": count_if(_exceeds_max_length("product")),
    }
    orphan_rule = {"orders_orphan": F.sum(when(col("unknown"), col("order_rows")))}
    return (
        _count_violations(customers, customer_rules, count("*"))
        .union(_count_violations(orders, order_rules, count("*")))
        .union(
            _count_violations(
                _summarize_buyers(customers, orders), orphan_rule, F.sum("order_rows")
            )
        )
    )


def with_rule_violations(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Add a ``broken_rules`` column listing the rules each order violates, empty if it is valid.

    Orders are joined to the unknown customer ids rather than the known ones. The unknown ids are
    usually few enough to broadcast, which avoids shuffling full order rows.
    """
    unknown_ids = materialize(
        _summarize_buyers(customers, orders).filter("unknown").drop("order_rows")
    )
    violations = all_matching_labels(
        {
            "null_order_id": col("order_id").isNull(),
            "null_customer_id": col("customer_id").isNull(),
            "unknown_customer": col("unknown"),
            "long_product": _exceeds_max_length("product"),
            "null_created_at": col("created_at").isNull(),
        }
    )
    flagged_orders = lookup_join(orders, unknown_ids, "customer_id", "left")
    return flagged_orders.select(*orders.columns, violations.alias("broken_rules"))


def find_inflated_order_counts(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Find customers whose order count in the analysis is inflated by duplicate rows."""
    order_counts = (
        orders.dropna(subset="order_id")
        .groupBy("customer_id")
        .agg(
            count("*").alias("order_rows"),
            count_distinct("order_id").alias("distinct_orders"),
        )
    )
    return (
        customers.groupBy("customer_id")
        .agg(count("*").alias("customer_rows"))
        .join(order_counts, "customer_id")
        .withColumn("reported_orders", col("customer_rows") * col("order_rows"))
        .withColumn("surplus", col("reported_orders") - col("distinct_orders"))
        .filter(col("surplus") > 0)
    )


def compute_hourly_ingestion_lag(
    orders: DataFrame, rules: RiskRules = STREAM_RULES
) -> DataFrame:
    """Compute exact quantiles of seconds from creation to first ingestion, per ingestion hour."""
    lags = (
        orders.dropna(subset=["order_id", "created_at"])
        .groupBy("order_id")
        .agg(
            F.min("created_at").alias("created"), F.min("processed_at").alias("landed")
        )
        .select(
            floor_to_period("landed", HOUR).alias("hour_start"),
            elapsed("created", "landed").alias("lag"),
        )
    )

    def count_orders_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    lag = col("lag")
    return (
        compute_distribution(lags, "hour_start", "lag")
        .groupBy("hour_start")
        .agg(
            F.sum("copies").alias("order_count"),
            *quantile_aggregates(
                "lag", {"median_lag": Fraction(1, 2), "p99_lag": Fraction(99, 100)}
            ),
            F.max(lag).alias("max_lag"),
            count_orders_where(lag >= rules.recency_limit.total_seconds()).alias(
                "missed_recency"
            ),
            count_orders_where(lag > rules.lookback.total_seconds()).alias(
                "missed_lookback"
            ),
        )
    )


def _exceeds_max_length(column_name: str) -> Column:
    return length(column_name) > MAX_LENGTH[column_name]


def _count_duplicates(key: str) -> Column:
    return count(key) - count_distinct(key)


def _summarize_buyers(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count order rows per customer id, flagging ids missing from ``customers`` as ``unknown``."""
    known_ids = customers.groupBy("customer_id").agg(lit(True).alias("known"))
    is_unknown = col("customer_id").isNotNull() & col("known").isNull()
    return (
        orders.groupBy("customer_id")
        .agg(count("*").alias("order_rows"))
        .join(known_ids, "customer_id", "left")
        .select("customer_id", "order_rows", is_unknown.alias("unknown"))
    )


def _count_violations(
    df: DataFrame, rules: Mapping[str, Column], row_count: Column
) -> DataFrame:
    counts = [
        null_as_zero(violations).alias(name) for name, violations in rules.items()
    ]
    rule_rows = explode_records(
        *({"rule_name": name, "violations": col(name)} for name in rules)
    )
    return df.agg(*counts, null_as_zero(row_count).alias("rows_checked")).select(
        rule_rows, "rows_checked"
    )


@job
def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the lake against the source's keys, foreign key, length limits and levels."""
    return build_constraint_report(*tables.read_lake_tables(spark, data_dir))


@job
def lake_orders_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split ingested orders into valid and rejected tables, and return the rejected rows."""
    folder = resolve_output_folder(spark, output)
    flagged_orders = with_rule_violations(*tables.read_lake_tables(spark, data_dir))
    is_valid = col("broken_rules") == ""
    overwrite_table(
        flagged_orders.filter(is_valid).drop("broken_rules"), f"{folder}/valid_orders"
    )
    return overwrite_table(
        flagged_orders.filter(~is_valid), f"{folder}/rejected_orders"
    )


@job
def lake_duplicate_inflation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much updates and replays in the lake inflate each customer's order count."""
    return find_inflated_order_counts(*tables.read_lake_tables(spark, data_dir))


@job
def lake_ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly ingestion lag, and how many orders miss the risk score's time limits."""
    return compute_hourly_ingestion_lag(tables.lake_orders(spark, data_dir))
