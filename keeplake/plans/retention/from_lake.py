"""Churn analysis over landed lake tables, and the risk table that stores its results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.functions.times import at, utc_now
from keeplake.jobs import job
from keeplake.operators.figures import filter_recent
from keeplake.plans.retention.score import (
    ORDER_COUNTS_SCHEMA,
    SCORES_SCHEMA,
    landed_churn_scores,
    count_landed_orders,
)
from keeplake.reporting import log_preview, report_counts
from keeplake.schemas import ENTITIES, TIMESTAMP, schema
from keeplake.sinks.formats import lake_format
from keeplake.sinks.plain import empty_dataframe
from keeplake.sinks.workspace import resolve_output_folder
from keeplake.sources import tables
from keeplake.timeline import LOG_START

LINEAGE_COLUMNS = ("analysis_timestamp", "processed_batch_id")

_PREVIEW_ROWS = 10


class Analysis(NamedTuple):
    """A point-in-time computation over recent customers and orders, with its output schema."""

    run: Callable[[DataFrame, DataFrame, datetime, RiskRules], DataFrame]
    columns: StructType


def _count_orders(customers: DataFrame, orders: DataFrame, *_: object) -> DataFrame:
    return count_landed_orders(customers, orders)


SIMPLE_ANALYSIS = Analysis(_count_orders, ORDER_COUNTS_SCHEMA)
FULL_ANALYSIS = Analysis(landed_churn_scores, SCORES_SCHEMA)


def build_sql_analysis(spark: SparkSession, query: str) -> Analysis:
    """Build an analysis from a SQL query over ``recent_customers`` and ``recent_orders``.

    An invalid query fails immediately. Both names are CTEs scoped to the query, so analyses that
    share a session don't conflict.
    """
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    statement = (
        "WITH recent_customers AS (SELECT * FROM {customers}),\n"
        f"recent_orders AS (SELECT * FROM {{orders}})\n({escaped_query}\n)"
    )

    def run_query(customers: DataFrame, orders: DataFrame, *_: object) -> DataFrame:
        return spark.sql(statement, customers=customers, orders=orders).drop(
            *LINEAGE_COLUMNS
        )

    output_schema = run_query(
        *(empty_dataframe(spark, entity.lake_schema) for entity in ENTITIES)
    ).schema
    return Analysis(run_query, output_schema.toNullable())


class RiskTable:
    """Runs an analysis and stores each result with its timestamp and batch ID."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        analysis: Analysis,
        rules: RiskRules = STREAM_RULES,
    ):
        self.analysis = analysis
        self.rules = rules
        table_schema = schema(analysis.columns, analysis_timestamp=TIMESTAMP)
        self.table = lake_format(spark).by_batch(
            spark, path, table_schema, "processed_batch_id"
        )
        self.table.create()

    def analyse(
        self,
        customers: DataFrame,
        orders: DataFrame,
        now: datetime,
        batch_id: int | None = None,
        stamp: datetime | None = None,
    ) -> DataFrame:
        """Analyse the lookback window as of ``now``, append the result and return the stored batch.

        ``batch_id`` defaults to the next available ID. Reusing an ID appends nothing.
        """
        batch_id = self.table.last_batch() + 1 if batch_id is None else batch_id
        customers = filter_recent(customers, now, self.rules.lookback)
        orders = filter_recent(orders, now, self.rules.lookback)
        result = self.analysis.run(customers, orders, now, self.rules)
        self.table.append(
            result.withColumn("analysis_timestamp", at(stamp or now)), batch_id
        )

        log_label = f"analysis {batch_id}"
        stored_df = self.table.read_batch(batch_id)
        report_counts(
            log_label,
            recent_customers=customers,
            recent_orders=orders,
            result_rows=stored_df,
        )
        log_preview(log_label, stored_df, _PREVIEW_ROWS)
        return stored_df

    def newest(self) -> DataFrame:
        return self.table.read_newest()

    def history(self) -> DataFrame:
        """Return all stored analysis results with their schemas merged."""
        return self.table.read_evolved()


@job
def lake_retention_simple(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_START,
    batch_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count recent orders per new customer in the lake, and append the counts to the risk table."""
    risk_table = RiskTable(
        spark, f"{resolve_output_folder(spark, output)}/risk", SIMPLE_ANALYSIS
    )
    return risk_table.analyse(
        *tables.read_lake_tables(spark, data_dir), now, batch_id, stamp=utc_now()
    )


@job
def lake_retention_full(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_START,
    rules: RiskRules = STREAM_RULES,
    batch_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Score the lake's new customers for churn risk, and append the scores to the risk table."""
    risk_table = RiskTable(
        spark, f"{resolve_output_folder(spark, output)}/risk", FULL_ANALYSIS, rules
    )
    scores = risk_table.analyse(
        *tables.read_lake_tables(spark, data_dir), now, batch_id, stamp=utc_now()
    )
    return scores.drop(*LINEAGE_COLUMNS)
