"""Recency, frequency and monetary (RFM) scores for all buyers."""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from keeplake.functions.risk import is_cancelled
from keeplake.functions.times import DAY, count_whole_periods
from keeplake.functions.values import as_indicator, explode_records
from keeplake.jobs import job
from keeplake.operators.figures import filter_created_before
from keeplake.operators.quantiles import compute_distribution, quantile_aggregates
from keeplake.sinks.workspace import materialize
from keeplake.sources import tables
from keeplake.timeline import LOG_END

_SCORE_LEVELS = 5

# Costs above this are treated as data entry errors and excluded from spend.
_MAX_PLAUSIBLE_COST = 1_000_000_000


def compute_rfm_scores(orders: DataFrame, now: datetime) -> DataFrame:
    """Score each buyer from 1 to 5 on each RFM metric, by the share of buyers who rank lower.

    A buyer outranks at least k/5 of all buyers if and only if their value exceeds the k-th
    quintile, so four exact cutoffs per metric avoid a global sort.
    """
    cost = col("cost")
    cost_cents = when(
        cost.between(0, _MAX_PLAUSIBLE_COST), F.round(cost * 100)
    ).otherwise(0)
    buyers = materialize(
        filter_created_before(orders, now)
        .filter(~is_cancelled())
        .groupBy("customer_id")
        .agg(
            count_whole_periods(F.max("created_at"), now, DAY).alias("recency_days"),
            count("*").alias("frequency"),
            F.sum(cost_cents.cast("long")).alias("spent_cents"),
        )
    )
    metrics = {
        "recency_score": -col("recency_days").cast("long"),
        "frequency_score": col("frequency"),
        "spend_score": col("spent_cents"),
    }
    unpivoted = buyers.select(
        explode_records(*({"score": n, "merit": m} for n, m in metrics.items()))
    )
    probabilities = {
        f"cut_{k}": Fraction(k, _SCORE_LEVELS) for k in range(1, _SCORE_LEVELS)
    }
    by_metric = compute_distribution(unpivoted, "score", "merit").groupBy("score")
    cutoffs = {
        name: values
        for name, *values in by_metric.agg(
            *quantile_aggregates("merit", probabilities)
        ).collect()
    }
    return buyers.withColumns(
        {
            name: sum(
                (as_indicator(metric > cutoff) for cutoff in cutoffs.get(name, ())),
                lit(1),
            )
            for name, metric in metrics.items()
        }
    )


@job
def customer_rfm(
    spark: SparkSession, data_dir: str, *, now: datetime = LOG_END
) -> DataFrame:
    """Rank all buyers by recency, frequency and spend."""
    return compute_rfm_scores(tables.shop_orders(spark, data_dir), now)
