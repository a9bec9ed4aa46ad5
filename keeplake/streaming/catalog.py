"""Registry of streaming jobs for the CLI. Each factory's keyword arguments are its job options."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import SparkSession

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.plans.retention.from_lake import (
    FULL_ANALYSIS,
    SIMPLE_ANALYSIS,
    build_sql_analysis,
)
from keeplake.sources import tables
from keeplake.streaming.alerts import CampaignAlerts
from keeplake.streaming.all_tables import AllTablesLanding
from keeplake.streaming.base import StreamJob
from keeplake.streaming.landing import FULL_ROUTES, SLIM_ROUTES, Landing
from keeplake.streaming.monitoring import HeavyHitters, TopicCounts
from keeplake.streaming.orders import (
    CurrentOrders,
    DeduplicatedOrderVersions,
    EnrichedOrders,
)
from keeplake.streaming.quarantine import ValidatedLanding
from keeplake.streaming.retention import RetentionStream
from keeplake.streaming.scoring import ModelScoring, RuleScoring
from keeplake.streaming.signups import IdleSignups, SignupOrders
from keeplake.streaming.totals import CustomerTotals, HourlyProductOrders
from keeplake.streaming.windows import OrderSessions, SlidingCancelRate


def retention(
    spark: SparkSession,
    folder: str,
    *,
    full_score: bool = False,
    sql: str | None = None,
    now: datetime | None = None,
    rules: RiskRules = STREAM_RULES,
) -> StreamJob:
    """Build the main job, which ingests both topics and analyses new customers after each batch."""
    if sql and full_score:
        raise ValueError(
            "a SQL query takes the place of the score; give one or the other"
        )
    analysis = (
        build_sql_analysis(spark, sql)
        if sql
        else FULL_ANALYSIS if full_score else SIMPLE_ANALYSIS
    )
    return RetentionStream(spark, folder, analysis=analysis, now=now, rules=rules)


def landing(
    spark: SparkSession, folder: str, *, orders: bool = True, all_columns: bool = False
) -> StreamJob:
    """Build a job that ingests customers and, by default, orders into lake tables."""
    routes = FULL_ROUTES if all_columns else SLIM_ROUTES
    return Landing(spark, folder, routes=routes if orders else routes[:1])


def current_orders(
    spark: SparkSession, folder: str, *, data: str | None = None
) -> StreamJob:
    """Build a job that upserts orders, optionally bootstrapped from the lake in ``data``."""
    return CurrentOrders(
        spark, folder, lake=tables.lake_orders(spark, data) if data else None
    )


def enriched_orders(spark: SparkSession, folder: str, *, data: str) -> StreamJob:
    """Build a job that enriches each order version from the customers table in ``data``."""
    return EnrichedOrders(spark, folder, customers=tables.shop_customers(spark, data))


STREAMS: dict[str, Callable[..., StreamJob]] = {
    "retention": retention,
    "landing": landing,
    "validated_landing": ValidatedLanding,
    "all_tables": AllTablesLanding,
    "current_orders": current_orders,
    "distinct_versions": DeduplicatedOrderVersions,
    "enriched_orders": enriched_orders,
    "customer_totals": CustomerTotals,
    "hourly_product_orders": HourlyProductOrders,
    "sliding_cancel_rate": SlidingCancelRate,
    "order_sessions": OrderSessions,
    "signup_orders": SignupOrders,
    "idle_signups": IdleSignups,
    "campaign_alerts": CampaignAlerts,
    "rule_scoring": RuleScoring,
    "model_scoring": ModelScoring,
    "topic_counts": TopicCounts,
    "heavy_hitters": HeavyHitters,
}
