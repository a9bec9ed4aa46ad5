"""Rule-level diagnostics that explain why customers are flagged as at risk."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from keeplake.functions.risk import BATCH_RULES, STREAM_RULES, RiskRules
from keeplake.functions.values import all_of, any_of, as_indicator
from keeplake.jobs import job
from keeplake.operators.figures import (
    mark_cancelled,
    aggregate_order_metrics,
    filter_recent,
)
from keeplake.plans.retention.from_source import get_customer_orders
from keeplake.sources import tables
from keeplake.timeline import LOG_END


def compute_rule_funnel(
    metrics: DataFrame, now: datetime, rules: RiskRules = STREAM_RULES
) -> DataFrame:
    """For each rule, count customers who pass it, pass all rules up to it, or fail only it."""
    predicates = rules.tests(now)
    passed = [col(name) for name in predicates]
    rule_stats = [
        struct(
            lit(index + 1).alias("rule_no"),
            lit(name).alias("rule_name"),
            count("*").alias("tested"),
            count_if(passed[index]).alias("passing"),
            count_if(all_of(passed[: index + 1])).alias("passing_so_far"),
            count_if(~passed[index] & (col("failed") == 1)).alias("failing_only"),
        )
        for index, name in enumerate(predicates)
    ]
    return (
        metrics.withColumns(predicates)
        .withColumn("failed", sum(as_indicator(~rule_passed) for rule_passed in passed))
        .agg(array(*rule_stats).alias("lines"))
        .select(inline("lines"))
    )


def compare_rule_variants(
    customers: DataFrame, orders: DataFrame, now: datetime
) -> DataFrame:
    """Return new customers whose counts or risk flag differ between batch and streaming rules."""

    def score_variant(
        variant: str, variant_orders: DataFrame, rules: RiskRules
    ) -> DataFrame:
        return aggregate_order_metrics(variant_orders).select(
            "customer_id",
            col("total_orders").alias(f"{variant}_orders"),
            col("cancelled_orders").alias(f"{variant}_cancelled"),
            as_indicator(rules.at_risk(now)).alias(f"{variant}_at_risk"),
        )

    customer_orders = get_customer_orders(
        filter_recent(customers, now), mark_cancelled(orders, BATCH_RULES)
    )
    batch_scores = score_variant("batch", customer_orders, BATCH_RULES)
    stream_scores = score_variant(
        "stream", mark_cancelled(filter_recent(orders, now), STREAM_RULES), STREAM_RULES
    )
    column_pairs = [
        (f"batch_{name}", f"stream_{name}")
        for name in ("orders", "cancelled", "at_risk")
    ]
    # The streaming orders are a subset of the batch orders, so a left join covers every difference.
    return (
        batch_scores.join(stream_scores, "customer_id", "left")
        .fillna(0)
        .filter(any_of(col(left) != col(right) for left, right in column_pairs))
        .select("customer_id", *(name for pair in column_pairs for name in pair))
    )


@job
def retention_rule_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    rules: RiskRules = STREAM_RULES,
) -> DataFrame:
    """Report how many new customers pass each rule, and how many fail only that rule."""
    customers, orders = tables.read_shop_tables(spark, data_dir)
    metrics = aggregate_order_metrics(
        mark_cancelled(filter_recent(orders, now, rules.lookback), rules)
    )
    new_customer_metrics = metrics.join(
        filter_recent(customers, now, rules.lookback), "customer_id", "semi"
    )
    return compute_rule_funnel(new_customer_metrics, now, rules)


@job
def retention_variant_diff(
    spark: SparkSession, data_dir: str, *, now: datetime = LOG_END
) -> DataFrame:
    """List customers whose batch and streaming scoring results differ."""
    return compare_rule_variants(*tables.read_shop_tables(spark, data_dir), now)
