"""Score new customers from current-state rows, so updates and duplicates are not double-counted."""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from keeplake.functions.risk import STREAM_RULES, RiskRules
from keeplake.functions.times import utc_now
from keeplake.jobs import job
from keeplake.models.churn import ChurnModel, churn_examples
from keeplake.operators.changes import extract_changes
from keeplake.operators.figures import is_recent
from keeplake.operators.first_day import FIRST_DAY
from keeplake.plans.retention.score import compute_churn_scores
from keeplake.schemas import BOOLEAN, DOUBLE, ENTITIES, INT, LONG, TEXT, schema
from keeplake.sinks.snapshots import SnapshotTable
from keeplake.sinks.workspace import cached, resolve_output_folder
from keeplake.sources import tables
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.base import StreamJob
from keeplake.streaming.orders import open_current_state_table
from keeplake.timeline import LOG_END


class LiveScoring(StreamJob):
    """Maintains current customers and orders, and scores recent ones after each non-empty batch.

    Scores depend on the current time even when the data is unchanged, so the entire lookback
    window is rescored. ``now`` is a fixed timestamp, or ``None`` to use the system clock.
    """

    columns: StructType

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None,
        now: datetime | None,
        lookback: timedelta,
    ):
        super().__init__(spark, folder)
        self.now = now
        self.lookback = lookback
        self.live = {
            entity: open_current_state_table(spark, self.folder, entity)
            for entity in ENTITIES
        }
        self.scores = SnapshotTable(spark, f"{self.folder}/scores", self.columns)

    @abstractmethod
    def score(
        self, customers: DataFrame, orders: DataFrame, now: datetime
    ) -> DataFrame:
        """Compute scores from the current customers and orders in the lookback window."""

    def transform(self, source: ChangeSource) -> DataFrame:
        return source.decoded(self.spark)

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if not batch_df.count():
                return
            for entity, table in self.live.items():
                table.merge(extract_changes(batch_df, entity), batch_id)
        now = self.now or utc_now()
        customers, orders = (
            table.read_where(is_recent(now, self.lookback)).select(entity.columns)
            for entity, table in self.live.items()
        )
        scores = self.score(customers, orders, now)
        self.scores.publish(scores.select(self.columns.fieldNames()), batch_id)

    def result(self) -> DataFrame:
        return self.scores.read()


class RuleScoring(LiveScoring):
    """Scores current-state rows with heuristic risk rules."""

    name = "rule_scoring"
    columns = schema(
        customer_id=LONG,
        membership_level=TEXT,
        total_orders=LONG,
        cancelled_orders=LONG,
        at_risk_customer=INT,
        trigger_retention_campaign=BOOLEAN,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        now: datetime | None = None,
        rules: RiskRules = STREAM_RULES,
    ):
        super().__init__(spark, folder, now, rules.lookback)
        self.rules = rules

    def score(
        self, customers: DataFrame, orders: DataFrame, now: datetime
    ) -> DataFrame:
        return compute_churn_scores(customers, orders, now, self.rules)


class ModelScoring(LiveScoring):
    """Scores customers with a saved churn model, which the stream loads and never retrains."""

    name = "model_scoring"
    columns = schema(
        customer_id=LONG,
        total_orders=LONG,
        cancelled_orders=LONG,
        churn_probability=DOUBLE,
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        model: str,
        now: datetime | None = None,
    ):
        super().__init__(spark, folder, now, FIRST_DAY)
        self.model = ChurnModel.load(spark, model)

    def score(
        self, customers: DataFrame, orders: DataFrame, now: datetime
    ) -> DataFrame:
        return self.model.score(customers, orders)


@job
def stream_retention_current(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    rules: RiskRules = STREAM_RULES,
    output: str | None = None,
) -> DataFrame:
    """Score churn risk from the stream's current state, excluding duplicate and deleted rows."""
    return RuleScoring(spark, output, now=now, rules=rules).catch_up(
        StoredLog.in_folder(data_dir)
    )


@job
def stream_churn_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = LOG_END,
    model: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Maintain a churn probability per new customer, training a model first if none is given."""
    folder = resolve_output_folder(spark, output)
    if model is None:
        model = f"{folder}/churn_model"
        ChurnModel.fit(
            churn_examples(*tables.read_shop_tables(spark, data_dir), now)
        ).save(model)
    return ModelScoring(spark, folder, model=model, now=now).catch_up(
        StoredLog.in_folder(data_dir)
    )
