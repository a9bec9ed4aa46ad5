"""Customer cohort analytics: retention, survival curves and the sign-up funnel."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    product,
)

from keeplake.functions.risk import is_cancelled
from keeplake.functions.times import DAY, at, utc_date, count_whole_periods
from keeplake.jobs import job
from keeplake.operators.figures import filter_created_before
from keeplake.operators.first_day import (
    after_first_day,
    on_first_day,
    with_registration,
)
from keeplake.sources import tables
from keeplake.timeline import LOG_END


def compute_cohort_activity(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute the share of each daily sign-up cohort that orders, by whole days since sign-up."""
    activity = (
        with_registration(orders.select("customer_id", "created_at"), customers)
        .filter(col("created_at") >= col("registration_time"))
        .groupBy(
            utc_date("registration_time").alias("cohort_date"),
            count_whole_periods("registration_time", "created_at", DAY).alias(
                "day_number"
            ),
        )
        .agg(
            count_distinct("customer_id").alias("active_customers"),
            count("*").alias("order_count"),
        )
    )
    return (
        activity.join(
            _count_daily_signups(customers).toDF("cohort_date", "cohort_size"),
            "cohort_date",
        )
        .select(
            "cohort_date",
            "day_number",
            "cohort_size",
            "active_customers",
            "order_count",
        )
        .withColumn("retention_rate", col("active_customers") / col("cohort_size"))
    )


def compute_survival_curves(
    customers: DataFrame, orders: DataFrame, now: datetime
) -> DataFrame:
    """Compute a Kaplan-Meier curve of days to first return for each membership level."""
    customers = filter_created_before(customers, now)
    order_times = filter_created_before(orders, now).select("customer_id", "created_at")
    first_returns = (
        with_registration(order_times, customers)
        .filter(after_first_day())
        .groupBy("customer_id")
        .agg(F.min("created_at").alias("returned_at"))
    )
    duration = count_whole_periods("created_at", coalesce("returned_at", at(now)), DAY)
    daily_counts = (
        customers.join(first_returns, "customer_id", "left")
        .groupBy("membership_level", duration.alias("day_number"))
        .agg(count("*").alias("leaving"), count("returned_at").alias("returned"))
    )
    # After aggregation each level has one row per day, so the window partitions are small.
    level_window = Window.partitionBy("membership_level")
    survival_probability = product(1 - col("returned") / col("waiting"))
    return daily_counts.withColumn(
        "waiting", F.sum("leaving").over(level_window.orderBy(desc("day_number")))
    ).select(
        "membership_level",
        "day_number",
        "waiting",
        "returned",
        (col("leaving") - col("returned")).alias("censored"),
        survival_probability.over(level_window.orderBy("day_number")).alias(
            "still_away"
        ),
    )


def compute_signup_funnel(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Count customers per sign-up date by stage: first-day order, not cancelled, later order."""
    flagged_orders = orders.select(
        "customer_id", "created_at", is_cancelled().alias("cancelled")
    )
    is_first_day = on_first_day()
    stage_counts = (
        with_registration(flagged_orders, customers)
        .groupBy(
            "customer_id", utc_date("registration_time").alias("registration_date")
        )
        .agg(
            bool_or(is_first_day).alias("ordered"),
            bool_or(is_first_day & ~col("cancelled")).alias("kept"),
            bool_or(after_first_day()).alias("later"),
        )
        .groupBy("registration_date")
        .agg(
            count_if("ordered").alias("ordered"),
            count_if("kept").alias("kept"),
            count_if(col("kept") & col("later")).alias("came_back"),
            count("*").alias("buyers"),
        )
    )
    return (
        _count_daily_signups(customers)
        .join(stage_counts, "registration_date", "left")
        .fillna(0)
        .withColumn("never_ordered", col("registered") - col("buyers"))
        .drop("buyers")
    )


def _count_daily_signups(customers: DataFrame) -> DataFrame:
    return (
        customers.dropna(subset="created_at")
        .groupBy(utc_date("created_at").alias("registration_date"))
        .agg(count("*").alias("registered"))
    )


@job
def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily retention rate of each sign-up cohort."""
    return compute_cohort_activity(*tables.read_shop_tables(spark, data_dir))


@job
def return_survival(
    spark: SparkSession, data_dir: str, *, now: datetime = LOG_END
) -> DataFrame:
    """Estimate how long new customers take to return, per membership level."""
    return compute_survival_curves(*tables.read_shop_tables(spark, data_dir), now)


@job
def signup_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the daily funnel from sign-up to first order, non-cancelled order and return."""
    return compute_signup_funnel(*tables.read_shop_tables(spark, data_dir))
