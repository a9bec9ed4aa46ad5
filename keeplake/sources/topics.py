"""Streaming sources that read CDC messages from Kafka or from a Parquet change log."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming.listener import StreamingQueryProgress

from keeplake.operators.changes import decode
from keeplake.schemas import ENTITIES, MESSAGES_SCHEMA, Entity
from keeplake.sinks.files import Folder
from keeplake.sources.tables import repartition_for_parsing, table_path

DEFAULT_BATCH_SIZE = 1000
DEFAULT_BATCH_BYTES = 64 << 30

# Kafka source column names, in ``MESSAGES_SCHEMA`` field order.
_KAFKA_COLUMNS = (
    "key",
    "value",
    "topic",
    "partition",
    "offset",
    "timestamp",
    "timestampType",
)

# By default Spark would silently skip a file that arrives with a week-old modification time.
UNLIMITED_FILE_AGE = "36500d"


class ChangeSource(ABC):
    """Base class for streaming sources of CDC messages."""

    @abstractmethod
    def messages(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        """Stream raw messages from ``topics`` (all by default), starting at the earliest offsets."""

    def decoded(
        self, spark: SparkSession, entities: Sequence[Entity] = ENTITIES
    ) -> DataFrame:
        """Stream the messages for ``entities``, with the output schema of ``decode``."""
        return decode(
            self.messages(spark, [entity.topic for entity in entities]), entities
        )

    def taken(self, progress: StreamingQueryProgress) -> int:
        """Return the number of messages consumed by a micro-batch."""
        return progress.numInputRows

    def backlog(self, progress: StreamingQueryProgress) -> int | None:
        """Return the number of messages pending after a micro-batch, or None if unknown."""
        return None


@dataclass(frozen=True)
class KafkaSource(ChangeSource):
    """Reads CDC topics from a Kafka cluster. Requires Spark's Kafka connector."""

    servers: str
    batch_size: int = DEFAULT_BATCH_SIZE
    options: Mapping[str, str] = field(default_factory=dict)

    def messages(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        subscription = (
            {"subscribe": ",".join(topics)}
            if topics
            else {"subscribePattern": "[^_].*"}
        )
        options = {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": self.batch_size,
            **subscription,
            **self.options,
        }
        records = spark.readStream.format("kafka").options(**options).load()
        return records.select(*_KAFKA_COLUMNS).toDF(*MESSAGES_SCHEMA.fieldNames())

    def backlog(self, progress: StreamingQueryProgress) -> int | None:
        source = json.loads(progress.json)["sources"][0]
        if not source.get("latestOffset"):
            return None
        return _sum_offsets(source["latestOffset"]) - _sum_offsets(source["endOffset"])


def _sum_offsets(offsets: Mapping[str, Mapping[str, int]]) -> int:
    return sum(sum(partitions.values()) for partitions in offsets.values())


@dataclass(frozen=True)
class StoredLog(ChangeSource):
    """Reads messages from a single Parquet file or from a directory that may receive new files.

    Micro-batches consist of whole files, limited by ``files_per_batch`` if set and by
    ``batch_bytes`` otherwise.
    """

    path: str
    files_per_batch: int | None = None
    batch_bytes: int = DEFAULT_BATCH_BYTES

    @classmethod
    def in_folder(cls, data_dir: str) -> StoredLog:
        return cls(table_path(data_dir, "change_log"))

    def messages(
        self, spark: SparkSession, topics: Sequence[str] | None = None
    ) -> DataFrame:
        location = Folder(spark, self.path)
        reader = spark.readStream.schema(MESSAGES_SCHEMA).option(
            "maxFileAge", UNLIMITED_FILE_AGE
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        else:
            reader = reader.option("maxBytesPerTrigger", self.batch_bytes)
        if location.is_file():
            # The file source requires a directory or a glob, so match a single file with a glob.
            parent, separator, file_name = location.path.rpartition("/")
            messages = reader.parquet(f"{parent}{separator}{{{file_name}}}")
            messages = repartition_for_parsing(messages, location.size_in_bytes())
        else:
            messages = reader.parquet(location.path)
        return messages.filter(col("topic").isin(*topics)) if topics else messages
