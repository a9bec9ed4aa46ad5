"""Base class for streaming jobs: query naming, checkpointing and lifecycle management."""

from __future__ import annotations

import threading
import time
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from keeplake.reporting import report
from keeplake.session import default_settings
from keeplake.sinks.files import Folder
from keeplake.sinks.plain import empty_dataframe
from keeplake.sinks.workspace import resolve_output_folder, scratch_scope
from keeplake.sources.replay import Replay
from keeplake.sources.topics import ChangeSource

DEFAULT_INTERVAL = timedelta(seconds=10)

_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count requires an extra read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_POLL_SECONDS = 1

# Polling interval during a replay, used both as the query trigger and to detect batch completion.
_REPLAY_POLL = timedelta(milliseconds=50)

# A query captures the session config at startup, so concurrent starts must not mix their settings.
_start_lock = threading.Lock()


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under one folder.

    Spark may replay the last batch on restart, so ``write_batch`` must be idempotent. Starting
    the same job on the same folder resumes from its checkpoint.
    """

    name: str
    output_mode = "append"

    # Spark config defaults for the streaming query. Explicit session settings take precedence.
    query_defaults: Mapping[str, str] = {}

    # Config defaults applied throughout ``catch_up`` and ``follow``, unless set on the session.
    # File sources read their config from the session on every batch, not from the query.
    run_defaults: Mapping[str, str] = {}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = resolve_output_folder(spark, folder)
        self.checkpoint = f"{self.folder}/checkpoint"
        # Spark requires unique names for active queries, including instances of the same job.
        self.query_name = f"{self.name}_{zlib.crc32(self.folder.encode()):08x}"
        self.progress_observers: list[Callable[[StreamingQueryProgress], None]] = []
        self._written = self._passed_on = -1

    @abstractmethod
    def transform(self, source: ChangeSource) -> DataFrame:
        """Build the job's streaming DataFrame from the source."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of ``transform`` output to the job's tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current result from the job's tables."""

    def finish(self) -> None:
        """Finalize pending results after a bounded run has consumed all input."""

    def start(
        self, source: ChangeSource, interval: timedelta | None = None
    ) -> StreamingQuery:
        """Start the query, triggering every ``interval`` or using ``availableNow`` if omitted."""
        start_marker = Folder(self.spark, f"{self.folder}/_started")
        if start_marker.exists() and not Folder(self.spark, self.checkpoint).exists():
            # Without the checkpoint, batch IDs would reset and overwrite existing batches.
            raise ValueError(
                f"the tables in {self.folder} do not belong to {self.checkpoint}"
            )
        trigger = (
            {"availableNow": True}
            if interval is None
            else {"processingTime": f"{interval.total_seconds()} seconds"}
        )
        writer = (
            self.transform(source)
            .writeStream.queryName(self.query_name)
            .outputMode(self.output_mode)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with _start_lock, default_settings(
            self.spark, {**_STATE_DEFAULTS, **self.query_defaults}
        ):
            query = writer.start()
        start_marker.create()
        report(f"{self.name} started", query=query.name, id=query.id)
        return query

    def catch_up(
        self, source: ChangeSource, stop: threading.Event | None = None
    ) -> DataFrame:
        """Process all currently available input and return the result."""
        if self._run(source, stop):
            self.finish()
        return self.result()

    def follow(
        self,
        source: ChangeSource,
        stop: threading.Event,
        interval: timedelta = DEFAULT_INTERVAL,
    ) -> None:
        """Process new messages every ``interval`` until ``stop`` is set."""
        self._run(source, stop, interval)

    def play(
        self,
        replay: Replay,
        stop: threading.Event | None = None,
        interval: timedelta | None = None,
    ) -> DataFrame:
        """Process a replay slice by slice, at most one per ``interval``, and return the result."""
        stop = stop or threading.Event()
        # Complete any slice left unfinished by a previous run; it must remain a separate batch.
        if replay.has_begun and not self._supervise(self.start(replay), stop):
            return self.result()
        query = self.start(replay, _REPLAY_POLL)
        try:
            last_batch_id = self._written
            for _ in replay.releases():
                next_release_at = time.monotonic() + (
                    interval.total_seconds() if interval else 0
                )
                last_batch_id = self._await_batch(query, after=last_batch_id)
                if stop.wait(max(0.0, next_release_at - time.monotonic())):
                    break
            else:
                self.finish()
        finally:
            query.stop()
        return self.result()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        # Stateful queries deliver batches in a session with adaptive query execution disabled.
        # The union rebinds the batch to the job's session and is then optimized away.
        with scratch_scope():
            self.write_batch(
                empty_dataframe(self.spark, batch_df.schema).union(batch_df), batch_id
            )
        self._written = batch_id

    def _run(
        self,
        source: ChangeSource,
        stop: threading.Event | None,
        interval: timedelta | None = None,
    ) -> bool:
        with default_settings(self.spark, self.run_defaults):
            return self._supervise(self.start(source, interval), stop)

    def _supervise(self, query: StreamingQuery, stop: threading.Event | None) -> bool:
        """Notify progress observers; return True when the query ends, or False on ``stop``."""
        try:
            while not query.awaitTermination(_POLL_SECONDS):
                self._pass_on_progress(query)
                if stop and stop.is_set():
                    _await_current_batch(query)
                    return False
            return True
        finally:
            query.stop()
            self._pass_on_progress(query)

    def _await_batch(self, query: StreamingQuery, after: int) -> int:
        """Wait for the query to commit a batch newer than ``after`` and return its ID."""
        while not after < self._written <= _get_last_committed_batch_id(query):
            if query.awaitTermination(_REPLAY_POLL.total_seconds()):
                raise RuntimeError(f"{query.name} was stopped from outside")
        self._pass_on_progress(query)
        return self._written

    def _pass_on_progress(self, query: StreamingQuery) -> None:
        for progress in query.recentProgress if self.progress_observers else ():
            if progress.batchId > self._passed_on and _ran_batch(progress):
                self._passed_on = progress.batchId
                for observer in self.progress_observers:
                    observer(progress)


def _ran_batch(progress: StreamingQueryProgress) -> bool:
    """Return whether a batch ran. Idle queries also report progress, using the next batch ID."""
    return "addBatch" in progress.durationMs


def _get_last_committed_batch_id(query: StreamingQuery) -> int:
    progress = query.lastProgress
    return -1 if progress is None else progress.batchId - (not _ran_batch(progress))


def _await_current_batch(query: StreamingQuery) -> None:
    def get_last_progress_timestamp() -> str | None:
        progress = query.lastProgress
        return progress and progress.timestamp

    initial_timestamp = get_last_progress_timestamp()
    while (
        query.status["isTriggerActive"]
        and get_last_progress_timestamp() == initial_timestamp
    ):
        if query.awaitTermination(_POLL_SECONDS):
            return
