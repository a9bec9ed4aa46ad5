"""Replay a stored change log in message timestamp order, one slice per micro-batch."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit
from pyspark.sql.streaming.listener import StreamingQueryProgress

from keeplake.functions.times import EPOCH, period_number
from keeplake.functions.values import floor_div
from keeplake.operators.changes import decode, is_in_topics
from keeplake.operators.key_set import KeySet
from keeplake.operators.ordered import with_row_number
from keeplake.schemas import ENTITIES, LOG_ORDER, MESSAGES_SCHEMA, Entity
from keeplake.sinks.files import Folder
from keeplake.sinks.plain import empty_dataframe, write_parquet
from keeplake.sinks.workspace import materialize, scratch_scope
from keeplake.sources.tables import read_log
from keeplake.sources.topics import UNLIMITED_FILE_AGE, ChangeSource

_SLICE, _INTAKE = "slice", "intake"


class Replay(ChangeSource):
    """A streaming source that replays ``log`` in slices of ``step`` (a duration or message count).

    Each run ingests the log's new messages and decodes them into slices under ``folder``. Raw values
    contain card numbers and are never copied. Slices are then moved one at a time into the stream's
    input directory, so a replay resumes where it stopped. Late messages, whose period has already
    been replayed, form an additional slice of the last replayed period.
    """

    def __init__(
        self, spark: SparkSession, log: str, folder: str, step: timedelta | int
    ):
        self._spark = spark
        self._log = log
        self._step = step
        self._schema = decode(empty_dataframe(spark, MESSAGES_SCHEMA)).schema
        self._waiting = Folder(spark, f"{folder}/waiting")
        self._released = Folder(spark, f"{folder}/released")
        self._released.create()
        self._current = max(
            (slice_id for slice_id, _ in _list_slices(self._released)), default=None
        )
        self._backlog: int | None = None

    @property
    def has_begun(self) -> bool:
        return self._current is not None

    def clock(self) -> datetime:
        """Return the end of the current replay period. Requires ``step`` to be a duration."""
        return EPOCH + (self._current + 1) * self._step

    def messages(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        raise ValueError(
            "a replay keeps no raw messages; run this job on the log or on Kafka"
        )

    def decoded(
        self, spark: SparkSession, entities: Sequence[Entity] = ENTITIES
    ) -> DataFrame:
        reader = spark.readStream.schema(self._schema)
        reader = reader.options(recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE)
        topics = [entity.topic for entity in entities]
        return reader.parquet(self._released.path).filter(is_in_topics(topics))

    def releases(self) -> Iterator[None]:
        """Release one slice at a time. The caller must let the stream process it before advancing."""
        with scratch_scope():
            self._take_in()
        for slice_id, ingest_id in _list_slices(self._waiting):
            slice_path = f"{_INTAKE}={ingest_id}/{_SLICE}={slice_id}"
            if self._backlog is not None:
                self._backlog -= self._rows_in(self._waiting / slice_path).count()
            self._current = slice_id
            (self._waiting / slice_path).move_to(self._released / slice_path)
            yield

    def backlog(self, progress: StreamingQueryProgress) -> int:
        if self._backlog is None:
            self._backlog = self._rows_in(self._waiting).count()
        return self._backlog

    def _take_in(self) -> None:
        """Ingest new messages into slices, reading only the log positions of those already ingested."""
        ingest_ids = self._waiting.completed(_INTAKE)
        messages = read_log(self._spark, self._log).filter(
            is_in_topics([e.topic for e in ENTITIES])
        )
        if ingest_ids:
            pending_dirs = (
                self._waiting / f"{_INTAKE}={ingest_id}" for ingest_id in ingest_ids
            )
            ingested = self._rows_in(self._released, *pending_dirs)
            join_keys = ["topic", *LOG_ORDER]
            new_positions = KeySet(
                messages.select(join_keys).join(ingested, join_keys, "anti")
            )
            if new_positions.keys.isEmpty():
                return
            messages = new_positions.select_from(messages)
        target_dir = self._waiting / f"{_INTAKE}={len(ingest_ids)}"
        write_parquet(self._sliced(decode(messages)), target_dir.path, [_SLICE])
        self._backlog = None

    def _sliced(self, df: DataFrame) -> DataFrame:
        if isinstance(self._step, timedelta):
            period = period_number("msg_timestamp", self._step)
            return df.withColumn(_SLICE, greatest(period, lit(self._current)))
        existing_slices = [*_list_slices(self._released), *_list_slices(self._waiting)]
        next_slice_id = max(
            (slice_id + 1 for slice_id, _ in existing_slices), default=0
        )
        numbered = with_row_number(
            materialize(df), ["msg_timestamp", "topic", *LOG_ORDER], _SLICE
        )
        return numbered.withColumn(
            _SLICE, next_slice_id + floor_div(col(_SLICE), self._step)
        )

    def _rows_in(self, *folders: Folder) -> DataFrame:
        reader = self._spark.read.schema(self._schema)
        return reader.parquet(
            *(folder.path for folder in folders), recursiveFileLookup=True
        )


def _list_slices(folder: Folder) -> list[tuple[int, int]]:
    """Return ``(slice_id, ingest_id)`` for each slice, in replay order."""
    paths = folder.find(f"{_INTAKE}=*/{_SLICE}=*")
    return sorted(
        tuple(map(int, reversed(re.findall(r"-?\d+", path)))) for path in paths
    )
