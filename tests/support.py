"""Helpers for comparing results and for providing input to streaming tests."""

from __future__ import annotations

import io
import logging
import math
import os
import random
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keeplake.expected import expected_sql, omitted_columns
from keeplake.jobs import Job
from keeplake.schemas import (
    CARD_NUMBER,
    CUSTOMERS,
    MESSAGES_SCHEMA,
    ORDERS,
    TEXT,
    schema,
)
from keeplake.sinks.batches import SCHEMA_FILE
from keeplake.sources.topics import StoredLog

TABLE_SCHEMAS = {
    "shop_customers": CUSTOMERS.schema,
    "shop_orders": schema(ORDERS.schema, **{CARD_NUMBER: TEXT}),
    "lake_customers": CUSTOMERS.lake_schema,
    "lake_orders": ORDERS.lake_schema,
    "change_log": MESSAGES_SCHEMA,
}


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def to_arrow_table(rows: Sequence[Mapping], table_schema: StructType) -> pa.Table:
    """Convert rows to an Arrow table, filling missing columns with nulls."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table_schema))


def frame(
    spark: SparkSession, rows: Sequence[Mapping], table_schema: StructType
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, table_schema), table_schema)


def write_shop(data_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write the tables to a data directory as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), table_schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(query))


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that rows match as multisets, with a float tolerance to allow for summation order."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    for got, wanted in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(map(_values_match, got, wanted)), f"got {got}, expected {wanted}"
    assert actual.num_rows == expected.num_rows


def assert_matches_reference_sql(result_df: DataFrame, job: Job, data_dir: str) -> None:
    """Assert that a result matches the output of the reference SQL for ``job``."""
    query = expected_sql(job)
    assert_same_rows(result_df.drop(*omitted_columns(query)), run_sql(query, data_dir))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def list_data_files(directory: Path | str) -> set[Path]:
    paths = Path(directory).rglob("*.parquet")
    return {path for path in paths if path.is_file() and path.name != SCHEMA_FILE}


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Return the number of rows that Spark tasks read from files while ``action`` runs."""
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())

    # At the retained stage limit, Spark evicts skipped stages first, which read nothing, and then
    # the oldest. No executed stage is lost as long as the action stays well below that limit.
    assert len(stage_ids) < int(spark.conf.get("spark.ui.retainedStages", "1000")) / 2
    row_count = 0
    for stage_id in stage_ids:
        try:
            row_count += context.statusStore().lastStageAttempt(stage_id).inputRecords()
        except Py4JJavaError as error:
            if error.java_exception.getMessage() != f"No stage with id {stage_id}":
                raise
    return row_count


def read_stored_bytes(directory: Path | str) -> bytes:
    """Concatenate the contents of all files under a directory, decoding Parquet data files."""
    data_files = list_data_files(directory)
    other_files = {
        path for path in Path(directory).rglob("*") if path.is_file()
    } - data_files
    table_contents = (
        repr(pq.ParquetFile(path).read().to_pydict()).encode() for path in data_files
    )
    return b"".join([*table_contents, *(path.read_bytes() for path in other_files)])


def split_log(data_dir: str, parts: int, shuffled: bool) -> list[pa.Table]:
    """Split a data directory's change log into batches, shuffled or in timestamp order."""
    log = pq.read_table(f"{data_dir}/change_log.parquet").sort_by("msg_timestamp")
    if shuffled:
        log = log.take(random.Random(0).sample(range(log.num_rows), log.num_rows))
    batch_size = math.ceil(log.num_rows / parts)
    return [
        log.slice(start, batch_size) for start in range(0, log.num_rows, batch_size)
    ]


class GrowingLog:
    """A Parquet change log where each call to ``send`` appends one micro-batch."""

    def __init__(self, folder: Path):
        folder.mkdir(parents=True)
        self.folder = folder
        self.source = StoredLog(str(folder), files_per_batch=1)
        self._sent = 0

    def send(self, messages: pa.Table | Sequence[Mapping]) -> None:
        table = (
            messages
            if isinstance(messages, pa.Table)
            else to_arrow_table(messages, MESSAGES_SCHEMA)
        )
        staging_path = self.folder / "_arriving"
        pq.write_table(table, staging_path)
        # The file source reads files in modification time order, so each needs a distinct mtime.
        os.utime(staging_path, (0, time.time() + self._sent))
        staging_path.rename(self.folder / f"{self._sent}.parquet")
        self._sent += 1


def get_logged_values(
    log_records: Sequence[logging.LogRecord], attribute: str = "figures"
) -> list:
    """Return an attribute (``figures`` or the preview ``row``) of each log record that has it."""
    return [
        getattr(record, attribute)
        for record in log_records
        if hasattr(record, attribute)
    ]


def get_physical_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def _sorted_rows(table: pa.Table) -> list[tuple]:
    def normalize_timestamp(value: object) -> object:
        is_tz_aware = isinstance(value, datetime) and value.tzinfo
        return value.astimezone(UTC).replace(tzinfo=None) if is_tz_aware else value

    def get_sort_key(row: tuple) -> tuple:
        exact_keys = [repr(value) for value in row if not isinstance(value, float)]
        float_keys = [
            (1, 0) if math.isnan(x) else (0, x) for x in row if isinstance(x, float)
        ]
        return exact_keys, float_keys

    columns = (
        [normalize_timestamp(value) for value in column.to_pylist()]
        for column in table.columns
    )
    return sorted(zip(*columns), key=get_sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted
