"""Emit one campaign alert per customer, at the first order message that puts them at risk.

The rules are evaluated at the message timestamp of every order version, over the versions visible
at that time: those already sent and still within the lookback window. Joining each evaluation to
its versions would be quadratic for a high-volume customer. Instead, each version produces intervals
during which it increments a counter, and running sums over the interval boundaries give the counter
values at every evaluation time (a sweep-line algorithm).
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, lit, min_by, when

from keeplake.functions.risk import STREAM_RULES, RiskRules, is_treated
from keeplake.functions.times import (
    DAY,
    EPOCH,
    MICROSECOND,
    at,
    from_micros,
    to_epoch_micros,
    shift_timestamp,
)
from keeplake.functions.values import all_of, explode_records
from keeplake.jobs import job
from keeplake.operators.changes import is_about
from keeplake.operators.key_set import KeySet
from keeplake.operators.ordered import (
    max_before,
    min_before,
    with_window_columns,
    sum_before,
)
from keeplake.operators.skew import HotKeys, find_hot_keys, lookup_join
from keeplake.schemas import BOOLEAN, CUSTOMERS, LONG, TEXT, TIMESTAMP, schema
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.daily import DailyBatchTable
from keeplake.sinks.snapshots import SnapshotTable
from keeplake.sinks.workspace import cached, materialize, scratch_scope
from keeplake.sources.replay import Replay
from keeplake.sources.tables import table_path
from keeplake.sources.topics import ChangeSource
from keeplake.streaming.base import StreamJob

ALERTS_SCHEMA = schema(
    customer_id=LONG, alert_time=TIMESTAMP, total_orders=LONG, cancelled_orders=LONG
)

# Record versions from both topics; order_id is null for customer records.
_VERSIONS_SCHEMA = schema(
    customer_id=LONG,
    order_id=LONG,
    product=TEXT,
    cancelled=BOOLEAN,
    created_at=TIMESTAMP,
    sent_at=TIMESTAMP,
)

_INTERVAL_SCHEMA = schema(since=TIMESTAMP, until=TIMESTAMP)

_COUNTERS = (
    "total_orders",
    "cancelled_orders",
    "unique_products",
    "registrations",
    "outrun",
)


def find_first_alerts(
    versions: DataFrame, rules: RiskRules = STREAM_RULES
) -> DataFrame:
    """Return each customer's earliest alert, evaluating the rules at versions flagged ``is_test``."""
    hot_keys = find_hot_keys(versions, "customer_id")
    order_events = versions.dropna(subset="order_id").select(
        "customer_id", col("sent_at").alias("time"), "created_at", "is_test"
    )
    deltas = [
        when(col("counter") == name, col("step")).otherwise(0) for name in _COUNTERS
    ]
    timeline = hot_keys.rereadable(
        _compute_counter_deltas(versions, rules, hot_keys)
        .unionByName(order_events, allowMissingColumns=True)
        .groupBy("customer_id", "time")
        .agg(
            *(F.sum(delta).alias(name) for name, delta in zip(_COUNTERS, deltas)),
            F.max("created_at").alias("created_at"),
            bool_or("is_test").alias("is_test"),
        )
    )
    window_aggs = {f"earlier_{name}": sum_before(name) for name in _COUNTERS}
    window_aggs["newest_before"] = max_before("created_at")
    conditions = rules.tests("time") | {"session": col("outrun") == 0}
    return (
        with_window_columns(timeline, ["customer_id"], ["time"], window_aggs, hot_keys)
        .withColumns({name: col(name) + col(f"earlier_{name}") for name in _COUNTERS})
        .withColumn("last_order_time", greatest("created_at", "newest_before"))
        .filter(
            col("is_test") & (col("registrations") > 0) & all_of(conditions.values())
        )
        .groupBy("customer_id")
        .agg(
            F.min("time").alias("alert_time"),
            min_by("total_orders", "time").alias("total_orders"),
            min_by("cancelled_orders", "time").alias("cancelled_orders"),
        )
    )


def _compute_counter_deltas(
    versions: DataFrame, rules: RiskRules, hot_keys: HotKeys
) -> DataFrame:
    """Return timestamped +1/-1 deltas (the ``step`` column) for each customer's counters."""
    intervals = versions.withColumns(
        {
            "start": col("sent_at"),
            "end": shift_timestamp("created_at", rules.lookback + MICROSECOND),
        }
    ).filter(col("start") < col("end"))
    orders = intervals.dropna(subset="order_id")
    registrations = intervals.filter(col("order_id").isNull()).select(
        "customer_id", lit("registrations").alias("counter"), "start", "end"
    )
    return (
        registrations.union(_compute_distinct_intervals(orders, hot_keys))
        .union(_compute_span_violation_intervals(orders, rules, hot_keys))
        .filter(col("start") < col("end"))
        .select(
            "customer_id",
            "counter",
            explode_records(
                {"time": col("start"), "step": 1}, {"time": col("end"), "step": -1}
            ),
        )
    )


def _compute_distinct_intervals(orders: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Return intervals for the distinct counts, trimming overlaps so each item is counted once."""
    order_id = col("order_id").cast("string")
    items = explode_records(
        {"counter": "total_orders", "item": order_id},
        {"counter": "cancelled_orders", "item": when(col("cancelled"), order_id)},
        {"counter": "unique_products", "item": col("product")},
    )
    intervals = orders.select("customer_id", items, "start", "end").dropna(
        subset="item"
    )
    keys = ["customer_id", "counter", "item"]
    return with_window_columns(
        intervals, keys, ["start", "end"], {"covered": max_before("end")}, hot_keys
    ).select(
        "customer_id", "counter", greatest("start", "covered").alias("start"), "end"
    )


def _compute_span_violation_intervals(
    orders: DataFrame, rules: RiskRules, hot_keys: HotKeys
) -> DataFrame:
    """Return the intervals during which a visible order violates the session rule.

    A violation starts once any order placed at least ``span_limit`` later has been sent. That time
    is the running minimum of the message timestamp, with rows sorted by descending order time.
    """
    order_micros = to_epoch_micros(rules.clock("created_at"))
    sweep_events = explode_records(
        {"countdown": -order_micros, "asks": False},
        {"countdown": -order_micros - rules.span_limit // MICROSECOND, "asks": True},
    )
    window_aggs = {"outrun_at": min_before(when(~col("asks"), col("start")))}
    timeline = orders.select("customer_id", sweep_events, "start", "end")
    return (
        with_window_columns(
            timeline,
            ["customer_id"],
            ["countdown", "asks", "start"],
            window_aggs,
            hot_keys,
        )
        .filter(col("asks") & col("outrun_at").isNotNull())
        .select("customer_id", lit("outrun"), greatest("start", "outrun_at"), "end")
    )


class CampaignAlerts(StreamJob):
    """Appends at most one alert per treatment-group customer to an outbox.

    Messages with the same timestamp may be split across micro-batches, so evaluation at the latest
    timestamp is deferred until a later message arrives or a bounded run ends. An out-of-order
    message triggers re-evaluation from its timestamp onward, but cannot retract an alert.
    """

    name = "campaign_alerts"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        rules: RiskRules = STREAM_RULES,
    ):
        super().__init__(spark, folder)
        self.rules = rules
        state_schema = schema(_VERSIONS_SCHEMA, needed_until=TIMESTAMP)
        self.versions = DailyBatchTable(
            spark, f"{self.folder}/versions", state_schema, "needed_until"
        )
        # The range of message timestamps evaluated by each micro-batch.
        self.spans = SnapshotTable(spark, f"{self.folder}/spans", _INTERVAL_SCHEMA)
        # Batch n writes outbox part 2n; calling finish() after it writes part 2n + 1.
        self.outbox = BatchTable(
            spark, f"{self.folder}/outbox", ALERTS_SCHEMA, batch_column="part"
        )
        self.outbox.create()

    def transform(self, source: ChangeSource) -> DataFrame:
        is_version = is_about(CUSTOMERS) | col("order_id").isNotNull()
        is_relevant = is_version & is_treated() & col("created_at").isNotNull()
        return (
            source.decoded(self.spark)
            .withColumns(
                {"cancelled": self.rules.cancelled(), "sent_at": col("msg_timestamp")}
            )
            .select(*_VERSIONS_SCHEMA.fieldNames(), is_relevant.alias("matters"))
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        expires_at = greatest(
            "sent_at", shift_timestamp("created_at", self.rules.lookback)
        )
        with cached(batch):
            new_versions = (
                batch.filter("matters")
                .drop("matters")
                .withColumn("needed_until", expires_at)
            )
            self.versions.append(new_versions, batch_id)
            previous_end = self.spans.read(before=batch_id).select("until")
            interval = (
                batch.select("sent_at")
                .union(previous_end)
                .agg(F.min("sent_at"), F.max("sent_at"))
            )
            self.spans.publish(interval.toDF(*_INTERVAL_SCHEMA.fieldNames()), batch_id)
        self._decide(*self._last_span(), part=2 * batch_id)

    def finish(self) -> None:
        """Run deferred evaluations once no more messages with the latest timestamp can arrive."""
        _, latest_time = self._last_span()
        with scratch_scope():
            self._decide(
                latest_time,
                latest_time + MICROSECOND,
                part=2 * self.spans.version() + 1,
            )

    def result(self) -> DataFrame:
        return self.outbox.read().select(ALERTS_SCHEMA.fieldNames())

    def _last_span(self) -> tuple[datetime, datetime]:
        interval = (
            self.spans.read()
            .dropna()
            .select(to_epoch_micros("since"), to_epoch_micros("until"))
            .first()
        )
        return (
            (from_micros(interval[0]), from_micros(interval[1]))
            if interval
            else (EPOCH, EPOCH)
        )

    def _decide(self, since: datetime, until: datetime, part: int) -> None:
        """Evaluate the rules for order messages sent in ``[since, until)`` and append new alerts."""
        if part <= self.outbox.last_batch():
            return
        is_order = col("order_id").isNotNull()
        sent_at = col("sent_at")
        should_evaluate = is_order & (sent_at >= at(since)) & (sent_at < at(until))
        history = self.versions.read_since(since).select(_VERSIONS_SCHEMA.fieldNames())
        customer_keys = KeySet(history.filter(should_evaluate).select("customer_id"))
        versions = customer_keys.select_from(history).withColumn(
            "is_test", should_evaluate
        )
        candidates = materialize(
            versions.groupBy("customer_id")
            .agg(
                all_of(map(bool_or, ("is_test", "cancelled", ~is_order))).alias(
                    "may_fire"
                )
            )
            .filter("may_fire")
            .join(customer_keys.select_from(self.outbox.read()), "customer_id", "anti")
        )
        if not candidates.isEmpty():
            candidate_versions = materialize(
                lookup_join(versions, candidates, "customer_id", "semi")
            )
            self.outbox.append(find_first_alerts(candidate_versions, self.rules), part)


@job
def stream_campaign_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    rules: RiskRules = STREAM_RULES,
    step: timedelta = 4 * DAY,
    output: str | None = None,
) -> DataFrame:
    """Trigger the campaign once per treatment-group customer, as soon as they are at risk."""
    alerts = CampaignAlerts(spark, output, rules=rules)
    # Log files may not be in message timestamp order, but replay slices are.
    log_path = table_path(data_dir, "change_log")
    return alerts.play(Replay(spark, log_path, f"{alerts.folder}/replay", step))
