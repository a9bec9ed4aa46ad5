"""Next-week spend forecasts per customer."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    coalesce,
    col,
    count_if,
    exp,
    expm1,
    greatest,
    lit,
    log1p,
    var_pop,
    when,
)

from keeplake.functions.risk import amount_paid, is_cancelled
from keeplake.functions.times import (
    DAY,
    MICROSECOND,
    WEEK,
    at,
    elapsed,
    count_whole_periods,
    is_in_interval,
)
from keeplake.functions.values import as_indicator
from keeplake.jobs import job
from keeplake.models.learning import (
    as_vector,
    membership_level_features,
    linear_score,
    publish_metrics,
)
from keeplake.operators.figures import filter_created_before
from keeplake.sinks.workspace import materialize, resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_START

# Number of days in the activity bitmask, one bit per day.
_LOOKBACK_DAYS = 28


def weekly_spend(
    customers: DataFrame, orders: DataFrame, cutoff: datetime
) -> DataFrame:
    """Aggregate prior history and next-week spend for each customer created before the cutoff."""
    is_before_cutoff = col("created_at") < at(cutoff)
    spend = when(~is_cancelled(), amount_paid())
    days_ago = count_whole_periods("created_at", cutoff - MICROSECOND, DAY)
    day_bit = when(
        days_ago.between(0, _LOOKBACK_DAYS - 1), F.pow(2, days_ago).cast("long")
    )
    history = (
        filter_created_before(orders, cutoff + WEEK)
        .groupBy("customer_id")
        .agg(
            F.sum(when(is_in_interval("created_at", cutoff - WEEK, WEEK), spend)).alias(
                "last_week_spend"
            ),
            F.sum(when(~is_before_cutoff, spend)).alias("next_week_spend"),
            avg(when(is_before_cutoff, as_indicator(is_cancelled()))).alias(
                "cancelled_share"
            ),
            count_if(is_before_cutoff).alias("past_orders"),
            bit_or(day_bit).alias("active_days"),
            F.max(when(is_before_cutoff, col("created_at"))).alias("last_order_time"),
        )
    )
    return (
        filter_created_before(customers, cutoff)
        .select(
            "customer_id", "membership_level", "created_at", at(cutoff).alias("cutoff")
        )
        .join(history, "customer_id", "left")
        .fillna(0)
    )


def fit_spend_model(examples: DataFrame) -> LinearRegressionModel:
    """Fit a ridge regression on log-transformed next-week spend in a single pass."""
    if examples.isEmpty():
        raise ValueError("there are no training rows; choose a later cutoff")
    label = log1p("next_week_spend").alias("label")
    training_df = examples.select(as_vector(_features()).alias("features"), label)
    return LinearRegression(regParam=0.1, solver="normal").fit(training_df)


def with_forecast(df: DataFrame, model: LinearRegressionModel) -> DataFrame:
    """Add a non-negative ``predicted_spend`` column to the output of ``weekly_spend``."""
    log_prediction = greatest(linear_score(model, _features()), lit(0.0))
    return df.withColumn("predicted_spend", expm1(log_prediction))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean squared logarithmic error (MSLE) of the model and two baselines."""
    label = log1p("next_week_spend")
    return forecasts.agg(
        avg((log1p("predicted_spend") - label) ** 2).alias("model_error"),
        avg((log1p("last_week_spend") - label) ** 2).alias("last_week_error"),
        var_pop(label).alias("best_constant_error"),
    )


def _features() -> list[Column]:
    tenure_days = elapsed("created_at", "cutoff", DAY)
    recency_days = coalesce(elapsed("last_order_time", "cutoff", DAY), tenure_days)
    is_returning = as_indicator(elapsed("created_at", "last_order_time", DAY) >= 1)
    last_week_mask = col("active_days").bitwiseAND((1 << WEEK.days) - 1)
    return [
        log1p("last_week_spend"),
        log1p(bit_count(last_week_mask)),
        log1p(bit_count("active_days")),
        1 / (1 + col("past_orders")),
        col("cancelled_share"),
        is_returning,
        is_returning * as_indicator(last_week_mask > 0),
        log1p(recency_days),
        log1p(tenure_days),
        exp(-tenure_days / 2),
        *membership_level_features(),
    ]


@job
def customer_spend_model(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = LOG_START,
    output: str | None = None,
) -> DataFrame:
    """Train on the week before the cutoff and forecast spend for the week after it."""
    output_dir = resolve_output_folder(spark, output)
    customers, orders = tables.read_shop_tables(spark, data_dir)
    model = fit_spend_model(materialize(weekly_spend(customers, orders, cutoff - WEEK)))
    model.write().overwrite().save(f"{output_dir}/model")
    forecasts = materialize(
        with_forecast(weekly_spend(customers, orders, cutoff), model).select(
            "customer_id", "last_week_spend", "next_week_spend", "predicted_spend"
        )
    )
    publish_metrics(forecast_errors(forecasts), output_dir)
    return forecasts
