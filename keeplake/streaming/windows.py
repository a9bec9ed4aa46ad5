"""Exact distinct order counts in sliding windows and session windows.

Spark's built-in windows cannot count distinct values on a stream, and an order whose timestamp was
corrected appears at several event times. Event time is therefore bucketed into slots, and each
occurrence of an order records the slot of its previous occurrence. In any range of slots, the order
is counted only at the occurrence with no predecessor in that range. This makes the counts additive:
they can be pre-aggregated per slot, and a batch only needs to emit deltas for the affected orders.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, explode, lit, sequence, when

from keeplake.functions.risk import STREAM_RULES, is_cancelled
from keeplake.functions.times import HOUR, period_number, period_start, shift_timestamp
from keeplake.functions.values import as_indicator, null_as_false
from keeplake.jobs import job
from keeplake.operators.changes import versions
from keeplake.operators.key_set import KeySet
from keeplake.schemas import BOOLEAN, LONG, ORDERS, TIMESTAMP, schema
from keeplake.sinks.keyed import KeyedTable
from keeplake.sinks.workspace import materialize
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.base import StreamJob

SESSIONS_SCHEMA = schema(
    customer_id=LONG,
    first_order_time=TIMESTAMP,
    last_order_time=TIMESTAMP,
    total_orders=LONG,
    cancelled_orders=LONG,
)

# Maps each count to the column holding the slot of the order's previous qualifying occurrence.
_PREVIOUS_SLOT_COLUMNS = {
    "orders": "previous_slot",
    "cancelled": "previous_cancelled_slot",
}


class OrderSlotIndex:
    """Tracks the time slots in which each order occurs, separately for each value of ``scope``."""

    def __init__(
        self, spark: SparkSession, path: str, slot: timedelta, scope: Sequence[str] = ()
    ):
        self.slot = slot
        self.order = ["order_id", *scope]
        self.tally_keys = [*scope, "slot", *_PREVIOUS_SLOT_COLUMNS.values()]
        key_fields = dict.fromkeys([*self.order, "slot"], LONG)
        index_schema = schema(
            **key_fields, cancelled=BOOLEAN, first=TIMESTAMP, last=TIMESTAMP
        )
        self.table = KeyedTable(spark, path, index_schema, list(key_fields))

    def of(self, order_versions: DataFrame) -> DataFrame:
        return order_versions.dropna(subset=[*self.order, "created_at"]).select(
            *self.order,
            period_number("created_at", self.slot).alias("slot"),
            is_cancelled().alias("cancelled"),
            col("created_at").alias("first"),
            col("created_at").alias("last"),
        )

    def add(self, occurrences: DataFrame, batch_id: int) -> DataFrame:
        """Upsert a batch of order occurrences, and return the deltas to add to earlier counts."""
        previous_df = occurrences.limit(0)
        if not self.table.is_blank(before=batch_id):
            occurrences = materialize(occurrences)
            affected_orders = KeySet(occurrences.select(self.order))
            previous_df = materialize(self.table.read(affected_orders, before=batch_id))
        grouped = occurrences.unionByName(previous_df).groupBy(self.table.keys)
        self.table.merge(
            grouped.agg(
                bool_or("cancelled").alias("cancelled"), *_time_range_aggregates()
            ),
            batch_id,
        )
        current_df = self.table.merged_by(batch_id)
        return self.summed(
            self._tallies(current_df, sign=1).union(self._tallies(previous_df, sign=-1))
        )

    def summed(self, counts: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in ("orders", "cancelled")]
        return counts.groupBy(self.tally_keys).agg(*sums, *_time_range_aggregates())

    def _tallies(self, occurrences: DataFrame, sign: int) -> DataFrame:
        order_window = Window.partitionBy(self.order).orderBy("slot")
        preceding_window = order_window.rowsBetween(Window.unboundedPreceding, -1)
        cancelled_slot = when(col("cancelled"), col("slot"))
        return occurrences.withColumns(
            {
                "previous_slot": F.max("slot").over(preceding_window),
                "previous_cancelled_slot": F.max(cancelled_slot).over(preceding_window),
                "orders": lit(sign),
                "cancelled": as_indicator("cancelled") * sign,
            }
        )


def _time_range_aggregates() -> list[Column]:
    return [F.min("first").alias("first"), F.max("last").alias("last")]


def _deduplicated_count(count_col: str, first_slot: str) -> Column:
    """Return a row's count for a slot range, or 0 if its previous occurrence is in that range."""
    return when(col(_PREVIOUS_SLOT_COLUMNS[count_col]) >= col(first_slot), 0).otherwise(
        col(count_col)
    )


class SlidingCancelRate(StreamJob):
    """Maintains the shop-wide cancellation rate in windows of length ``hours``, sliding hourly."""

    name = "sliding_cancel_rate"

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, hours: int = 24
    ):
        super().__init__(spark, folder)
        self.hours = hours
        self.sightings = OrderSlotIndex(spark, f"{self.folder}/sightings", HOUR)
        counts_schema = schema(start=LONG, order_count=LONG, cancelled_orders=LONG)
        self.windows = KeyedTable(
            spark, f"{self.folder}/windows", counts_schema, ["start"]
        )

    def transform(self, source: ChangeSource) -> DataFrame:
        return self.sightings.of(versions(source.decoded(self.spark, [ORDERS]), ORDERS))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        order_count, cancelled_count = (
            F.sum(_deduplicated_count(name, "start")) for name in _PREVIOUS_SLOT_COLUMNS
        )
        window_counts = (
            self.sightings.add(batch_df, batch_id)
            .withColumn(
                "start", explode(sequence(col("slot") - self.hours + 1, "slot"))
            )
            .groupBy("start")
            .agg(
                order_count.alias("order_count"),
                cancelled_count.alias("cancelled_orders"),
            )
        )
        if not self.windows.is_blank(before=batch_id):
            window_counts = materialize(window_counts)
            previous_counts = self.windows.read(
                KeySet(window_counts.select("start")), before=batch_id
            )
            sums = [
                F.sum(name).alias(name) for name in ("order_count", "cancelled_orders")
            ]
            window_counts = (
                window_counts.union(previous_counts).groupBy("start").agg(*sums)
            )
        self.windows.merge(window_counts, batch_id)

    def result(self) -> DataFrame:
        return self.windows.read().select(
            period_start(col("start"), HOUR).alias("window_start"),
            period_start(col("start") + self.hours, HOUR).alias("window_end"),
            "order_count",
            "cancelled_orders",
            (col("cancelled_orders") / col("order_count")).alias("cancelled_share"),
        )


class OrderSessions(StreamJob):
    """Maintains each customer's sessions, in which consecutive orders are at most ``gap`` apart.

    The slot length equals the gap, so a slot never spans two sessions, and sessions are built from
    a customer's slots rather than individual orders. Only session-level aggregates are stored.
    """

    name = "order_sessions"

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        *,
        gap: timedelta = STREAM_RULES.span_limit,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.sightings = OrderSlotIndex(
            spark, f"{self.folder}/sightings", gap, ["customer_id"]
        )
        key_fields = dict.fromkeys(self.sightings.tally_keys, LONG)
        counts_schema = schema(
            **key_fields, orders=LONG, cancelled=LONG, first=TIMESTAMP, last=TIMESTAMP
        )
        self.tallies = KeyedTable(
            spark, f"{self.folder}/tallies", counts_schema, list(key_fields)
        )
        self.sessions = KeyedTable(
            spark,
            f"{self.folder}/sessions",
            SESSIONS_SCHEMA,
            ["customer_id", "first_order_time"],
        )

    def transform(self, source: ChangeSource) -> DataFrame:
        return self.sightings.of(versions(source.decoded(self.spark, [ORDERS]), ORDERS))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        deltas = self.sightings.add(batch_df, batch_id)
        previous_counts = self.tallies.read(before=batch_id)
        if not self.tallies.is_blank(before=batch_id):
            affected_customers = KeySet(
                self.sightings.table.merged_by(batch_id).select("customer_id")
            )
            previous_counts = materialize(
                self.tallies.read(affected_customers, before=batch_id)
            )
        self.tallies.replace(
            previous_counts,
            self._per_session(previous_counts.unionByName(deltas)),
            batch_id,
        )
        sessions = _sessionize(self.tallies.kept_by(batch_id))
        self.sessions.replace(_sessionize(previous_counts), sessions, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read()

    def _per_session(self, counts: DataFrame) -> DataFrame:
        """Aggregate counts per session, keyed by the session's first slot.

        Sessions never split, so an occurrence with a predecessor in the same session is always a
        duplicate. Only predecessors in earlier sessions are kept, in case a late order merges them.
        """
        customer_window = Window.partitionBy("customer_id").orderBy("first")
        previous_end = F.max("last").over(
            customer_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_session_start = ~null_as_false(
            col("first") <= shift_timestamp(previous_end, self.gap)
        )
        deduplicated_columns = {}
        for count_col, previous_slot_col in _PREVIOUS_SLOT_COLUMNS.items():
            deduplicated_columns[count_col] = _deduplicated_count(
                count_col, first_slot="slot"
            )
            deduplicated_columns[previous_slot_col] = when(
                col(previous_slot_col) < col("slot"), col(previous_slot_col)
            )
        return self.sightings.summed(
            counts.withColumn("opening_slot", when(is_session_start, col("slot")))
            .withColumn("slot", F.max("opening_slot").over(customer_window))
            .withColumns(deduplicated_columns)
        )


def _sessionize(counts: DataFrame) -> DataFrame:
    return counts.groupBy("customer_id", "slot").agg(
        F.min("first").alias("first_order_time"),
        F.max("last").alias("last_order_time"),
        F.sum("orders").alias("total_orders"),
        F.sum("cancelled").alias("cancelled_orders"),
    )


@job
def stream_sliding_cancel_rate(
    spark: SparkSession, data_dir: str, *, hours: int = 24, output: str | None = None
) -> DataFrame:
    """Track the shop-wide cancellation rate over a lookback window that slides hourly."""
    return SlidingCancelRate(spark, output, hours=hours).catch_up(
        StoredLog.in_folder(data_dir)
    )


@job
def stream_order_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    gap: timedelta = STREAM_RULES.span_limit,
    output: str | None = None,
) -> DataFrame:
    """Sessionize each customer's order stream by inactivity gap."""
    return OrderSessions(spark, output, gap=gap).catch_up(StoredLog.in_folder(data_dir))
