"""Main streaming job: ingest customers and orders, and analyse recent rows after each batch."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.functions.times import DAY, as_utc, utc_now
from keeplake.jobs import job
from keeplake.plans.retention.from_lake import (
    FULL_ANALYSIS,
    LINEAGE_COLUMNS,
    SIMPLE_ANALYSIS,
    Analysis,
    RiskTable,
    build_sql_analysis,
)
from keeplake.schemas import ENTITIES, Entity
from keeplake.sinks.workspace import cached, resolve_output_folder
from keeplake.sources.replay import Replay
from keeplake.sources.tables import table_path
from keeplake.sources.topics import StoredLog
from keeplake.streaming.landing import FULL_ROUTES, Landing
from keeplake.timeline import LOG_END

# Per product: recent order row count, sum of finite costs and number of distinct new customers.
PRODUCT_DEMAND_SQL = """
    SELECT product, count(*) AS order_rows,
           sum(cost) FILTER (WHERE abs(cost) < double('Infinity')) AS total_cost,
           count(DISTINCT newcomers.customer_id) AS new_buyers
    FROM recent_orders
    LEFT JOIN (SELECT DISTINCT customer_id FROM recent_customers) AS newcomers
        ON newcomers.customer_id = recent_orders.customer_id
    GROUP BY product
"""


class RetentionStream(Landing):
    """Appends one analysis per non-empty batch to a risk table. ``result`` returns the latest.

    ``now`` is a fixed timestamp or a clock function, and defaults to the system clock. The lake is
    partitioned by day, so the cost of an analysis does not grow with the lake's history.
    """

    name = "retention"

    # Disable ingestion previews; this job logs rows from its analysis instead.
    preview_rows = 0

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        analysis: Analysis = SIMPLE_ANALYSIS,
        now: datetime | Callable[[], datetime] | None = None,
        rules: RiskRules = STREAM_RULES,
    ):
        super().__init__(spark, folder, routes=FULL_ROUTES, by_day=True)
        self.now = now or utc_now
        self.risk = RiskTable(spark, f"{self.folder}/risk", analysis, rules)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not self.land(batch_df, batch_id):
                return
        now = self._time()
        lookback_start = now - self.risk.rules.lookback
        customers_df, orders_df = (
            self.tables[entity]
            .read_since(lookback_start)
            .select(entity.lake_schema.names)
            for entity in ENTITIES
        )
        self.risk.analyse(customers_df, orders_df, now, batch_id)

    def append(self, entity: Entity, df: DataFrame, batch_id: int) -> None:
        cutoff_date = as_utc(self._time() - self.risk.rules.lookback - DAY).date()
        self.tables[entity].append(df, batch_id, oldest_day=cutoff_date)

    def result(self) -> DataFrame:
        return self.risk.newest()

    def _time(self) -> datetime:
        return self.now() if callable(self.now) else self.now


@job
def stream_retention_simple(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Ingest both topics and count new customers' recent orders after each batch."""
    return RetentionStream(spark, output, now=now).catch_up(
        StoredLog.in_folder(data_dir)
    )


@job
def stream_retention_full(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    rules: RiskRules = STREAM_RULES,
    output: str | None = None,
) -> DataFrame:
    """Ingest both topics, scoring new customers and triggering the campaign after each batch."""
    stream = RetentionStream(
        spark, output, analysis=FULL_ANALYSIS, now=now, rules=rules
    )
    return stream.catch_up(StoredLog.in_folder(data_dir)).drop(*LINEAGE_COLUMNS)


@job
def stream_risk_history(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Replay the log day by day through the retention job and return each day's analysis.

    A day that receives late-arriving messages is reprocessed; only its latest analysis is returned.
    """
    folder = resolve_output_folder(spark, output)
    replay = Replay(spark, table_path(data_dir, "change_log"), f"{folder}/replay", DAY)
    stream = RetentionStream(spark, folder, now=replay.clock)
    stream.play(replay)
    timestamp_col, batch_id_col = LINEAGE_COLUMNS
    history_df = stream.risk.history()
    latest_batch_df = history_df.groupBy(timestamp_col).agg(
        F.max(batch_id_col).alias(batch_id_col)
    )
    return history_df.join(latest_batch_df, list(LINEAGE_COLUMNS), "semi").select(
        timestamp_col, "customer_id", "total_orders", batch_id_col
    )


@job
def stream_caller_sql(
    spark: SparkSession,
    data_dir: str,
    *,
    sql: str = PRODUCT_DEMAND_SQL,
    now: datetime = LOG_END,
    output: str | None = None,
) -> DataFrame:
    """Ingest both topics and run SQL over recent_customers and recent_orders after each batch."""
    stream = RetentionStream(
        spark, output, analysis=build_sql_analysis(spark, sql), now=now
    )
    return stream.catch_up(StoredLog.in_folder(data_dir))
