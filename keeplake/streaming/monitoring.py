"""Stream monitoring: per-topic traffic, hot keys and batch progress metrics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, inline, lit, octet_length
from pyspark.sql.streaming.listener import StreamingQueryProgress

from keeplake.functions.times import HOUR, floor_to_period
from keeplake.functions.values import any_of, null_as_zero, explode_records
from keeplake.jobs import job
from keeplake.operators.changes import is_about, versions
from keeplake.schemas import (
    BOOLEAN,
    DOUBLE,
    ENTITIES,
    LONG,
    ORDERS,
    TEXT,
    TIMESTAMP,
    schema,
)
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.keyed import KeyedTable
from keeplake.sinks.snapshots import SnapshotTable
from keeplake.sources import tables
from keeplake.sources.topics import DEFAULT_BATCH_BYTES, ChangeSource, StoredLog
from keeplake.streaming.base import DEFAULT_INTERVAL, StreamJob
from keeplake.streaming.landing import Landing

TOPIC_COUNTS_SCHEMA = schema(
    topic=TEXT,
    hour_start=TIMESTAMP,
    messages=LONG,
    null_values=LONG,
    value_bytes=LONG,
    routed=BOOLEAN,
)

HEAVY_HITTERS_SCHEMA = schema(
    dimension=TEXT, item=TEXT, estimated_messages=LONG, total_messages=LONG
)

PROGRESS_SCHEMA = schema(
    query_name=TEXT,
    query_id=TEXT,
    run_id=TEXT,
    started_at=TIMESTAMP,
    input_rows=LONG,
    duration_seconds=DOUBLE,
    rows_per_second=DOUBLE,
    backlog=LONG,
    keeps_up=BOOLEAN,
)


class TopicCounts(StreamJob):
    """Counts messages per topic and hour. ``routed`` flags topics that map to a lake table."""

    name = "topic_counts"
    output_mode = "update"

    # State is one row per topic and hour regardless of cluster size, so a few partitions suffice.
    query_defaults = {"spark.sql.shuffle.partitions": "4"}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        merge_keys = ["topic", "hour_start"]
        self.counts = KeyedTable(
            spark, f"{self.folder}/counts", TOPIC_COUNTS_SCHEMA, merge_keys
        )

    def transform(self, source: ChangeSource) -> DataFrame:
        return (
            source.messages(self.spark)
            .groupBy(
                "topic", floor_to_period("msg_timestamp", HOUR).alias("hour_start")
            )
            .agg(
                count("*").alias("messages"),
                count_if(col("msg_value").isNull()).alias("null_values"),
                F.sum(null_as_zero(octet_length("msg_value"))).alias("value_bytes"),
            )
            .withColumn("routed", any_of(map(is_about, ENTITIES)))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.counts.merge(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.counts.read()


class HeavyHitters(StreamJob):
    """Finds customers and products that account for at least ``share`` of all order versions.

    The state is one frequent-items sketch per dimension. A sketch of m items overcounts by at most
    3.5 / m of the total, so its size depends on ``share`` rather than on data volume.
    """

    name = "heavy_hitters"
    output_mode = "complete"

    _DIMENSIONS = {"customer": "customer_id", "product": "product"}

    def __init__(
        self, spark: SparkSession, folder: str | None = None, *, share: float = 0.005
    ):
        super().__init__(spark, folder)
        self.share = share
        self.tolerance = share / 10
        self.hitters = SnapshotTable(
            spark, f"{self.folder}/hitters", HEAVY_HITTERS_SCHEMA
        )

    def transform(self, source: ChangeSource) -> DataFrame:
        top_k = math.ceil(1 / (self.share - 2 * self.tolerance))
        max_items = math.ceil(3.5 / self.tolerance)
        sketches = [
            expr(
                f"approx_top_k({c}, {top_k}, {max_items}) FILTER (WHERE {c} IS NOT NULL) AS {c}"
            )
            for c in self._DIMENSIONS.values()
        ]
        orders_df = versions(source.decoded(self.spark, [ORDERS]), ORDERS)
        return orders_df.agg(*sketches, count("*").alias("total_messages"))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        top_k_type = "array<struct<item string, estimated_messages long>>"
        dimensions = [
            {"dimension": dimension, "top": col(column_name).cast(top_k_type)}
            for dimension, column_name in self._DIMENSIONS.items()
        ]
        min_count = col("total_messages") * (self.share - self.tolerance)
        self.hitters.publish(
            batch_df.select(explode_records(*dimensions), "total_messages")
            .select("dimension", inline("top"), "total_messages")
            .filter(col("estimated_messages") >= min_count),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.hitters.read()


class BacklogTrackingSource(ChangeSource):
    """Tracks a Parquet log's backlog by subtracting each batch's input rows from ``waiting``."""

    _METRIC = "taken"

    def __init__(self, log: StoredLog, waiting: int):
        self._log = log
        self._waiting = waiting

    def messages(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        return self._log.messages(spark, topics).observe(self._METRIC, count(lit(1)))

    def taken(self, progress: StreamingQueryProgress) -> int:
        return progress.observedMetrics[self._METRIC][0]

    def backlog(self, progress: StreamingQueryProgress) -> int:
        self._waiting -= self.taken(progress)
        return self._waiting


class ProgressLog:
    """Stores one metrics row per batch, including whether it finished within ``interval``."""

    def __init__(
        self,
        stream: StreamJob,
        source: ChangeSource,
        interval: timedelta = DEFAULT_INTERVAL,
    ):
        self.table = self.table_of(stream)
        self._source = source
        self._interval = interval

    @staticmethod
    def table_of(stream: StreamJob) -> BatchTable:
        return BatchTable(stream.spark, f"{stream.folder}/progress", PROGRESS_SCHEMA)

    def record(self, progress: StreamingQueryProgress) -> None:
        duration = timedelta(milliseconds=progress.batchDuration)
        metrics = {
            "query_name": progress.name,
            "query_id": str(progress.id),
            "run_id": str(progress.runId),
            "started_at": datetime.fromisoformat(progress.timestamp),
            "input_rows": self._source.taken(progress),
            "duration_seconds": duration.total_seconds(),
            "rows_per_second": progress.processedRowsPerSecond,
            "backlog": self._source.backlog(progress),
            "keeps_up": duration <= self._interval,
        }
        columns = [
            lit(metrics[f.name]).cast(f.dataType).alias(f.name) for f in PROGRESS_SCHEMA
        ]
        metrics_df = self.table.spark.range(1, numPartitions=1).select(columns)
        self.table.append(metrics_df, progress.batchId)


@job
def stream_topic_counts(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count messages per topic and hour, flagging traffic that is not routed to a lake table."""
    return TopicCounts(spark, output).catch_up(StoredLog.in_folder(data_dir))


@job
def stream_heavy_hitters(
    spark: SparkSession,
    data_dir: str,
    *,
    share: float = 0.005,
    output: str | None = None,
) -> DataFrame:
    """Find the most frequent customers and products in the orders stream using bounded memory."""
    return HeavyHitters(spark, output, share=share).catch_up(
        StoredLog.in_folder(data_dir)
    )


@job
def stream_progress_log(
    spark: SparkSession,
    data_dir: str,
    *,
    files_per_batch: int | None = None,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    interval: timedelta = DEFAULT_INTERVAL,
    output: str | None = None,
) -> DataFrame:
    """Run the landing job over the raw log, recording each batch's size, duration and backlog."""
    stream = Landing(spark, output)
    input_df = tables.read_log_metadata(spark, data_dir).filter(
        any_of(map(is_about, stream.tables))
    )
    rows_read = (
        ProgressLog.table_of(stream)
        .read()
        .agg(null_as_zero(F.sum("input_rows")))
        .first()[0]
    )
    log = StoredLog(
        tables.table_path(data_dir, "change_log"), files_per_batch, batch_bytes
    )
    source = BacklogTrackingSource(log, waiting=input_df.count() - rows_read)
    progress_log = ProgressLog(stream, source, interval)
    stream.progress_observers.append(progress_log.record)
    stream.catch_up(source)
    return progress_log.table.read()
