"""Ingest every CDC topic into a typed lake table, using the schemas embedded in its messages."""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import count, zip_longest
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    coalesce,
    col,
    count_if,
    inline,
    lit,
    struct,
    timestamp_micros,
    try_multiply,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from keeplake.functions.envelope import (
    COLUMN_TYPES,
    column_type,
    parse_schema_fields,
    parse_envelope,
    payload_field,
    split_envelope,
)
from keeplake.functions.times import DAY, MICROSECOND
from keeplake.functions.values import any_of, with_pushdown_barrier, explode_records
from keeplake.jobs import job
from keeplake.operators.changes import POSITION
from keeplake.operators.skew import lookup_join
from keeplake.reporting import report
from keeplake.schemas import (
    CARD_NUMBER,
    DOUBLE,
    LONG,
    MESSAGES_SCHEMA,
    TEXT,
    TIMESTAMP,
    schema,
)
from keeplake.sinks.batches import BATCH_ID, BatchTable
from keeplake.sinks.formats import lake_format
from keeplake.sinks.plain import empty_dataframe
from keeplake.sinks.workspace import cached, materialize
from keeplake.sources.topics import ChangeSource, StoredLog
from keeplake.streaming.base import StreamJob

PROFILE_SCHEMA = schema(
    topic=TEXT,
    field_name=TEXT,
    column_type=TEXT,
    table_rows=LONG,
    filled_rows=LONG,
    distinct_values=LONG,
    earliest=TIMESTAMP,
    latest=TIMESTAMP,
)

# Limit on table and column names collected to the driver. Exceeding it indicates an upstream
# problem and raises an error.
_MAX_NAMES = 100_000

# Compaction runs in a single task, so skip it when a batch has more rows than this for a topic.
_MAX_ROWS_TO_MERGE = 1_000_000

# Each value is profiled in one of these columns: dates as epoch days, timestamps as microseconds.
_VALUE_SCHEMA = schema(whole=LONG, real=DOUBLE, text=TEXT)
_MICROSECONDS_PER_UNIT = {"date": DAY // MICROSECOND, "timestamp": 1}


class LandedColumn(NamedTuple):
    """Maps a source field, identified by topic, name and type, to its lake table column."""

    topic: str
    field_name: str
    column_type: str
    column_name: str

    @property
    def field(self) -> StructField:
        return StructField(self.field_name, COLUMN_TYPES[self.column_type])


_CATALOG_SCHEMA = schema(**dict.fromkeys(LandedColumn._fields, TEXT))


class AllTablesLanding(StreamJob):
    """Ingests each topic into its own table, with topic discovery and schema evolution.

    A message populates only the fields declared in its own schema, and never the card number. The
    ``columns`` catalog table maps fields to columns. A column uses the field's name unless that name
    is invalid or already in use, e.g. by the same field with a different type. The job's result is
    a profile of all stored columns.
    """

    name = "all_tables"

    # Spark splits files by on-disk size, and messages are about 20x larger once decompressed.
    run_defaults = {"spark.sql.files.maxPartitionBytes": "16m"}

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.catalog = BatchTable(spark, f"{self.folder}/columns", _CATALOG_SCHEMA)
        self.catalog.create()
        self._writers: dict[str, BatchTable] = {}

    def table(self, topic: str, columns: Iterable[LandedColumn]) -> BatchTable:
        name = re.sub(r"[^a-z0-9._-]|^[._]", "-", topic)[:100]
        if name != topic or not name:
            name += f"-{zlib.crc32(topic.encode()):08x}"
        data_fields = [
            StructField(column.column_name, column.field.dataType) for column in columns
        ]
        table_schema = StructType(
            [*(MESSAGES_SCHEMA[name] for name in POSITION), *data_fields]
        )
        return lake_format(self.spark).by_batch(
            self.spark, f"{self.folder}/tables/{name}", table_schema
        )

    def columns(self) -> dict[str, list[LandedColumn]]:
        """Return the catalog's columns, grouped by topic."""
        by_topic = defaultdict(list)
        for row in sorted(_collect_names(self.catalog.read().drop(BATCH_ID))):
            by_topic[row.topic].append(LandedColumn(*row))
        return by_topic

    def transform(self, source: ChangeSource) -> DataFrame:
        raw_json = col("msg_value").cast("string").alias("text")
        messages = source.messages(self.spark).select("topic", *POSITION, raw_json)
        messages = messages.withColumn(
            "parts", with_pushdown_barrier(split_envelope("text"))
        )
        return messages.select("topic", *POSITION, "parts.header", "parts.body")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        # The embedded schema dominates message size; compression stores it once for thousands of rows.
        with cached(batch, compressed=True):
            # A topic has few distinct schemas, so parse each once and join it back to its messages.
            schemas = materialize(
                batch.groupBy("topic", "header")
                .count()
                .withColumn("listed", _extract_typed_fields("header"))
                .withColumn("header", xxhash64("topic", "header"))
            )
            topic_counts, fields = _collect_topics_and_fields(schemas)
            columns = self._with_new_columns(fields, batch_id)
            messages = batch.withColumn("header", xxhash64("topic", "header"))
            messages = lookup_join(
                messages, schemas.select("header", "listed"), "header"
            )
            for topic, row_count in topic_counts:
                topic_messages = messages.filter(col("topic") == topic)
                writer = self.table(topic, columns[topic])
                if row_count <= _MAX_ROWS_TO_MERGE:
                    # Reuse the writer across batches so it can compact its small files.
                    writer = self._writers.setdefault(topic, writer)
                writer.append(
                    _decode_typed_rows(topic_messages, columns[topic]), batch_id
                )
                report(
                    f"batch {batch_id}",
                    topic=topic,
                    rows=row_count,
                    columns=len(columns[topic]),
                )

    def result(self) -> DataFrame:
        columns, counts = [], []
        for topic, topic_columns in self.columns().items():
            columns_by_index = dict(enumerate(topic_columns, start=len(columns)))
            counts.append(
                _count_values(self.table(topic, topic_columns).read(), columns_by_index)
            )
            columns += topic_columns
        empty = empty_dataframe(self.spark, PROFILE_SCHEMA)
        return (
            empty.union(_build_profile(reduce(DataFrame.union, counts), columns))
            if counts
            else empty
        )

    def _with_new_columns(
        self, fields: list[Row], batch_id: int
    ) -> dict[str, list[LandedColumn]]:
        """Name the batch's new columns and register them in the catalog before writing any rows."""
        columns, new_columns = self.columns(), []
        for field in sorted(fields):
            existing = columns[field.topic]
            if tuple(field) not in {column[:3] for column in existing}:
                new_columns.append(
                    LandedColumn(
                        *field, _make_unique_column_name(field.field_name, existing)
                    )
                )
                existing.append(new_columns[-1])
        if new_columns:
            entries = explode_records(*(column._asdict() for column in new_columns))
            self.catalog.append(
                self.spark.range(1, numPartitions=1).select(entries), batch_id
            )
        return columns


def _collect_names(names: DataFrame) -> list:
    return _check_name_limit(names.take(_MAX_NAMES + 1))


def _check_name_limit(names: list) -> list:
    if len(names) > _MAX_NAMES:
        raise ValueError(f"the messages name over {_MAX_NAMES} tables or columns")
    return names


def _collect_topics_and_fields(
    schemas: DataFrame,
) -> tuple[list[tuple[str, int]], list[Row]]:
    """Collect each topic's message count and declared fields in a single query."""
    # Append a null sentinel to each schema's field list; its group holds the topic's message count.
    entries = array_append(coalesce("listed", array()), lit(None))
    counts = (
        schemas.select("topic", "count", inline(entries))
        .groupBy(struct("topic", "field_name", "column_type"))
        .sum("count")
        .take(2 * _MAX_NAMES + 1)
    )
    topic_counts = [
        (entry.topic, row_count)
        for entry, row_count in counts
        if entry.field_name is None
    ]
    fields = [entry for entry, _ in counts if entry.field_name is not None]
    return _check_name_limit(topic_counts), _check_name_limit(fields)


def _extract_typed_fields(header_col: str) -> Column:
    """Extract ``field_name`` and ``column_type`` for each declared field except the card number."""
    return F.transform(
        F.filter(
            parse_schema_fields(header_col),
            lambda entry: entry.field_name != CARD_NUMBER,
        ),
        lambda e: struct(
            e.field_name.alias("field_name"), column_type(e).alias("column_type")
        ),
    )


def _make_unique_column_name(field_name: str, columns: Sequence[LandedColumn]) -> str:
    reserved = {*POSITION, BATCH_ID, "", *(column.column_name for column in columns)}
    base_name = re.sub("[^a-z0-9_]", "_", field_name.lower())
    return next(
        n
        for n in (f"{base_name}_{k}" if k > 1 else base_name for k in count(1))
        if n not in reserved
    )


def _decode_typed_rows(
    messages: DataFrame, columns: Sequence[LandedColumn]
) -> DataFrame:
    """Decode the columns in one parse, with extra passes only for duplicate field names."""
    columns_by_name = defaultdict(list)
    for column in columns:
        columns_by_name[column.field_name.casefold()].append(column)
    select_exprs = []
    for pass_index, pass_columns in enumerate(zip_longest(*columns_by_name.values())):
        pass_columns = [column for column in pass_columns if column]
        parsed = parse_envelope(
            "body", StructType([column.field for column in pass_columns])
        )
        messages = messages.withColumn(
            f"parsed{pass_index}", with_pushdown_barrier(parsed)
        )
        for column in pass_columns:
            entry = struct(
                *(lit(getattr(column, n)).alias(n) for n in column._fields[1:3])
            )
            value = payload_field(col(f"parsed{pass_index}.payload"), column.field)
            is_declared = array_contains("listed", entry)
            select_exprs.append(when(is_declared, value).alias(column.column_name))
    return messages.select(*POSITION, *select_exprs)


def _count_values(df: DataFrame, columns: Mapping[int, LandedColumn]) -> DataFrame:
    """Count rows per column index (``number``) and value, so frequent values do not cause skew."""

    def build_record(index: int, column: LandedColumn) -> dict[str, object]:
        value, dtype = col(column.column_name), column.field.dataType
        if column.column_type == "timestamp":
            value, dtype = unix_micros(value), LONG
        elif column.column_type == "date":
            value, dtype = unix_date(value).cast(LONG), LONG
        exprs = (
            value if f.dataType == dtype else lit(None).cast(f.dataType)
            for f in _VALUE_SCHEMA
        )
        return dict(zip(_VALUE_SCHEMA.names, exprs), number=index)

    is_not_null = any_of(col(name).isNotNull() for name in _VALUE_SCHEMA.names)
    return (
        df.select(
            explode_records(
                *(build_record(index, column) for index, column in columns.items())
            )
        )
        .groupBy("number", *_VALUE_SCHEMA.names)
        .count()
        .select("number", "whole", is_not_null.alias("is_filled"), "count")
    )


def _build_profile(
    value_counts: DataFrame, columns: Sequence[LandedColumn]
) -> DataFrame:
    """Build one profile row per column. Names are added last to keep them out of the shuffle."""

    def lookup_by_index(values: Iterable[object]) -> Column:
        return lit(list(values))[col("number")]

    names = (
        lookup_by_index(getattr(c, name) for c in columns).alias(name)
        for name in PROFILE_SCHEMA.names[:3]
    )
    micros_per_unit = lookup_by_index(
        _MICROSECONDS_PER_UNIT.get(c.column_type) for c in columns
    )
    epoch_micros = try_multiply("whole", micros_per_unit.cast(LONG))
    return (
        value_counts.groupBy("number")
        .agg(
            F.sum("count").alias("table_rows"),
            F.sum(when(col("is_filled"), col("count")).otherwise(0)).alias(
                "filled_rows"
            ),
            count_if("is_filled").alias("distinct_values"),
            timestamp_micros(F.min(epoch_micros)).alias("earliest"),
            timestamp_micros(F.max(epoch_micros)).alias("latest"),
        )
        .select(*names, *PROFILE_SCHEMA.names[3:])
    )


@job
def stream_land_all_tables(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Ingest every topic into a typed table using its embedded schemas, and profile the columns."""
    return AllTablesLanding(spark, output).catch_up(StoredLog.in_folder(data_dir))
