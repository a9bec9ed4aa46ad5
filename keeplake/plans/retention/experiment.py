"""Evaluation of the risk rules and retention campaign against observed customer retention."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    getbit,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from keeplake.functions.risk import STREAM_RULES, RiskRules, is_treated
from keeplake.functions.times import HOUR, utc_date
from keeplake.functions.values import all_of, as_indicator, null_as_zero
from keeplake.jobs import job
from keeplake.operators.figures import filter_created_before
from keeplake.operators.first_day import RETURN_HORIZON, aggregate_first_day_metrics
from keeplake.sources import tables
from keeplake.timeline import LOG_END

# Candidate values for each threshold in the grid search.
THRESHOLD_GRID = {
    "min_orders": (1, 2, 3),
    "max_hours": (1, 2, 6, 24),
    "min_cancel_pct": (10, 30, 50),
    "max_products": (2, 3, 5),
}

# Chi-square critical value for one degree of freedom at a significance level of 0.001.
_CRITICAL_CHI_SQUARE = 10.828


def get_matured_first_day_metrics(
    customers: DataFrame,
    orders: DataFrame,
    now: datetime,
    rules: RiskRules = STREAM_RULES,
) -> DataFrame:
    """Return first-day metrics for customers whose return horizon has elapsed by ``now``."""
    return aggregate_first_day_metrics(
        filter_created_before(customers, now - RETURN_HORIZON), orders, rules
    )


def sweep_thresholds(
    first_day_metrics: DataFrame, grid: Mapping[str, Sequence[int]] = THRESHOLD_GRID
) -> DataFrame:
    """Compute precision and recall for every combination of thresholds in ``grid``.

    Customers are pre-aggregated into segments by the individual thresholds they pass. The grid
    bounds the number of segments, and only the segments are evaluated against each combination.
    """
    segments = _count_by_threshold_mask(first_day_metrics, grid)
    # An empty segment keeps every combination in the output even when there are no customers.
    empty_segment = first_day_metrics.sparkSession.range(1).select(
        lit(0).alias("customers")
    )
    combinations = segments.unionByName(empty_segment, allowMissingColumns=True)
    for name in grid:
        thresholds = posexplode(lit(list(grid[name]))).alias(f"{name}_bit", name)
        combinations = combinations.select("*", thresholds)
    flagged = all_of(getbit(f"{name}_passed", f"{name}_bit") == 1 for name in grid)
    return (
        combinations.groupBy(*grid)
        .agg(
            null_as_zero(F.sum(when(flagged, col("customers")))).alias("flagged"),
            null_as_zero(F.sum(when(flagged, col("churned")))).alias("flagged_churned"),
            F.sum("churned").alias("all_churned"),
        )
        .withColumn("precision_rate", try_divide("flagged_churned", "flagged"))
        .withColumn("recall_rate", try_divide("flagged_churned", "all_churned"))
        .drop("all_churned")
    )


def _count_by_threshold_mask(
    first_day_metrics: DataFrame, grid: Mapping[str, Sequence[int]]
) -> DataFrame:
    """Count customers grouped by one bitmask per threshold, with a bit set per value passed."""
    predicates = {
        "min_orders": lambda limit: col("total_orders") >= limit,
        "max_hours": lambda limit: col("hours") < limit,
        "min_cancel_pct": lambda pct: col("cancelled_orders") * 100
        > col("total_orders") * pct,
        "max_products": lambda limit: col("unique_products") < limit,
    }

    def build_bitmask(name: str) -> Column:
        bits = (
            as_indicator(predicates[name](limit)) * (1 << n)
            for n, limit in enumerate(grid[name])
        )
        return sum(bits).alias(f"{name}_passed")

    return (
        first_day_metrics.withColumn("hours", STREAM_RULES.span(HOUR))
        .groupBy(*map(build_bitmask, predicates))
        .agg(count("*").alias("customers"), count_if(~col("returned")).alias("churned"))
    )


def compare_return_rates(enrolled: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compare treatment and control customer return rates with a two-proportion z-test."""
    treated = is_treated()
    returned = col("returned")
    counts = enrolled.groupBy(*by).agg(
        *_group_size_aggregates(),
        count_if(~treated & returned).alias("control_returned"),
        count_if(treated & returned).alias("treatment_returned"),
    )
    n_control = counts.control_size
    n_treatment = counts.treatment_size
    lift = try_divide("treatment_returned", n_treatment) - try_divide(
        "control_returned", n_control
    )
    pooled_rate = try_divide(
        counts.control_returned + counts.treatment_returned, n_control + n_treatment
    )
    inverse_sizes = try_divide(lit(1), n_control) + try_divide(lit(1), n_treatment)
    standard_error = sqrt(pooled_rate * (1 - pooled_rate) * inverse_sizes)
    return counts.withColumns(
        {"lift": lift, "z_score": try_divide(lift, standard_error)}
    )


def check_group_balance(customers: DataFrame) -> DataFrame:
    """Test for sample ratio mismatch per registration date and membership level."""
    sizes = customers.groupBy(
        utc_date("created_at").alias("registration_date"), "membership_level"
    ).agg(*_group_size_aggregates())
    n_control = sizes.control_size
    n_treatment = sizes.treatment_size
    chi_square = F.pow(n_control - n_treatment, 2) / (n_control + n_treatment)
    return sizes.withColumns(
        {"chi_square": chi_square, "unbalanced": chi_square > _CRITICAL_CHI_SQUARE}
    )


def _group_size_aggregates() -> list[Column]:
    treated = is_treated()
    return [
        count_if(~treated).alias("control_size"),
        count_if(treated).alias("treatment_size"),
    ]


@job
def retention_threshold_sweep(
    spark: SparkSession, data_dir: str, *, now: datetime = LOG_END
) -> DataFrame:
    """Evaluate a grid of threshold settings against observed churn."""
    return sweep_thresholds(
        get_matured_first_day_metrics(*tables.read_shop_tables(spark, data_dir), now)
    )


@job
def ab_test_readout(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    rules: RiskRules = STREAM_RULES,
) -> DataFrame:
    """Test whether at-risk customers return at a higher rate in treatment than in control."""
    first_day_metrics = get_matured_first_day_metrics(
        *tables.read_shop_tables(spark, data_dir), now, rules
    )
    return compare_return_rates(first_day_metrics.filter(rules.at_risk_on_last_order()))


@job
def ab_group_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that ID-based assignment splits each registration date and membership level evenly."""
    return check_group_balance(tables.shop_customers(spark, data_dir))
