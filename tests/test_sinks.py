"""Test that sink writes are idempotent and crash-safe, and cleanup only removes owned files."""

import itertools
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrameWriter, SparkSession
from pyspark.sql.functions import assert_true, col, lit, timestamp_micros

from keeplake.functions.times import DAY, MICROSECOND
from keeplake.plans.retention.from_lake import lake_retention_full
from keeplake.schemas import LONG, TIMESTAMP, schema
from keeplake.session import LAKE_FORMAT, build_session
from keeplake.sinks.batches import BatchTable
from keeplake.sinks.daily import DailyBatchTable, DailyTable
from keeplake.sinks.delta import DeltaBatchTable, DeltaDailyBatchTable
from keeplake.sinks.files import Folder, OwnedFolder
from keeplake.sinks.keyed import KeyedTable
from keeplake.sinks.snapshots import SnapshotTable
from keeplake.sinks.workspace import (
    materialize,
    materialize_result,
    scratch_scope,
    get_shared_root,
)
from keeplake.streaming.retention import stream_retention_full
from keeplake.timeline import LOG_END
from tests.support import (
    assert_same_rows,
    list_data_files,
    frame,
    records,
    session_settings,
)

EVENTS = schema(id=LONG, created_at=TIMESTAMP)


@pytest.fixture
def events(spark):
    def make_events(*timestamps, first_id=0):
        rows = [
            {"id": row_id, "created_at": ts}
            for row_id, ts in enumerate(timestamps, first_id)
        ]
        return frame(spark, rows, EVENTS)

    return make_events


def ids(df):
    return sorted(row["id"] for row in records(df.select("id")))


def list_subdirectories(path):
    return sorted(child.name for child in Path(path).iterdir())


@pytest.mark.parametrize("layout", [BatchTable, DailyBatchTable])
def test_append_is_idempotent_and_supports_schema_evolution(
    spark, events, output, layout
):
    table = layout(spark, output, EVENTS)
    assert ids(table.read()) == ids(table.read_evolved()) == []

    table.append(events(LOG_END, None), batch_id=0)
    initial_files = list_data_files(output)
    for _ in range(2):
        table.append(
            events(None, first_id=2).withColumn("coupon", lit("new")), batch_id=1
        )

    assert ids(table.read()) == [0, 1, 2]
    coupons = [row["coupon"] for row in records(table.read_evolved().orderBy("id"))]
    assert coupons == [None, None, "new"]
    assert initial_files < list_data_files(output)


@pytest.mark.parametrize("layout", [BatchTable, DailyBatchTable])
def test_empty_table_supports_schema_inference(spark, output, layout):
    layout(spark, output, EVENTS).create()
    df = spark.read.parquet(output)
    assert df.isEmpty() and df.select(EVENTS.names).schema == EVENTS


def test_committed_batch_is_not_overwritten(spark, events, output):
    table = BatchTable(spark, output, EVENTS)
    for batch_id, first_id in ((0, 0), (1, 1), (1, 7), (0, 8)):
        table.append(events(None, first_id=first_id), batch_id)
    assert (ids(table.read()), ids(table.read_newest())) == ([0, 1], [1])


def test_read_since_prunes_old_partitions_of_multi_day_batch(spark, events, output):
    table = DailyBatchTable(spark, output, EVENTS)
    week = [LOG_END - n * DAY for n in range(7)]
    table.append(
        events(*week, LOG_END - MICROSECOND, None, LOG_END + 9 * DAY), batch_id=0
    )
    far_future = timestamp_micros(lit(2**62))
    table.append(
        events(None, first_id=10).withColumn("created_at", far_future), batch_id=1
    )

    recent_df = table.read_since(LOG_END)
    assert (
        ids(recent_df) == ids(spark.read.parquet(*recent_df.inputFiles())) == [0, 9, 10]
    )


def test_append_partitions_by_day_and_compacts_small_files(
    spark, events, output, monkeypatch
):
    monkeypatch.setattr(BatchTable, "merge_after", 3)
    DailyBatchTable(spark, output, EVENTS).append(
        events(LOG_END, first_id=100), batch_id=0
    )
    prior_run_files = list_data_files(output)
    table = DailyBatchTable(spark, output, EVENTS)
    for n in range(1, 9):
        batch_df = events(LOG_END, LOG_END - n * DAY, first_id=2 * n)
        table.append(batch_df, n, oldest_day=date(2025, 2, 28))

    assert ids(table.read()) == ids(spark.read.parquet(output)) == [*range(2, 18), 100]
    assert ids(table.read_batch(3)) == [6, 7]
    partitions = [
        f"filed_date={day}" for day in ("1970-01-01", "2025-02-28", "2025-03-01")
    ]
    assert sorted(path.name for path in Path(output).rglob("*/")) == [
        "_work",
        *partitions,
    ]
    assert (
        prior_run_files < list_data_files(output)
        and len(list_data_files(output)) == 1 + 2 * 2
    )


@pytest.mark.parametrize("moves_before_crash", range(8))
def test_crash_between_file_moves_causes_no_data_loss_or_duplicates(
    spark, output, monkeypatch, moves_before_crash
):
    monkeypatch.setattr(BatchTable, "merge_after", 3)
    original_move = Folder.move_to
    move_counter = itertools.count()

    def move_or_crash(source, target):
        if next(move_counter) == moves_before_crash:
            raise OSError("simulated crash")
        original_move(source, target)

    first_df, second_df = (
        spark.range(n, n + 3, numPartitions=3).withColumn("created_at", lit(LOG_END))
        for n in (0, 3)
    )
    table, restarted_table = (DailyBatchTable(spark, output, EVENTS) for _ in range(2))
    table.append(first_df, batch_id=0)
    # The second batch compacts the first batch's three files, moves in three new ones, and commits.
    monkeypatch.setattr(Folder, "move_to", move_or_crash)
    with pytest.raises(OSError, match="simulated crash"):
        table.append(second_df, batch_id=1)
    restarted_table.append(second_df, batch_id=1)
    assert (
        ids(restarted_table.read()) == ids(spark.read.parquet(output)) == list(range(6))
    )


def test_read_since_prunes_old_partitions(spark, events, output):
    table = DailyTable(spark, output, EVENTS)
    table.write(events(None, LOG_END - MICROSECOND, LOG_END, LOG_END + DAY))

    recent_df = table.read_since(LOG_END)
    assert (ids(table.read()), ids(recent_df)) == ([0, 1, 2, 3], [2, 3])
    assert all("created_date=2025-03-" in path for path in recent_df.inputFiles())


def test_replace_days_overwrites_or_clears_only_partitions_in_range(
    spark, events, output
):
    table = DailyTable(spark, output, EVENTS)
    table.write(events(None, LOG_END - 2 * DAY, LOG_END - DAY, LOG_END))
    out_of_range_files = list_data_files(f"{output}/created_date=2025-03-01")

    replacement_df = events(LOG_END - DAY, LOG_END, first_id=10)
    table.replace_days(replacement_df, date(2025, 2, 27), date(2025, 3, 1))

    assert ids(table.read()) == [0, 3, 10]
    assert out_of_range_files <= list_data_files(output)


def test_failed_publish_preserves_previous_snapshot(spark, output):
    table, reader = (SnapshotTable(spark, output, EVENTS) for _ in range(2))
    table.publish(spark.range(8))
    with pytest.raises(SparkRuntimeException):
        table.publish(table.read().filter(assert_true(col("id") < 7).isNull()))
    assert ids(table.read()) == ids(reader.read()) == list(range(8))

    table.publish(table.read().filter("id < 2"))
    assert ids(table.read()) == ids(reader.read()) == [0, 1]


def test_cleanup_removes_only_superseded_versions_from_same_run(
    spark, output, monkeypatch
):
    monkeypatch.setattr(SnapshotTable, "kept_versions", 2)
    SnapshotTable(spark, output, EVENTS).publish(spark.range(1))
    second_run_table = SnapshotTable(spark, output, EVENTS)
    for _ in range(4):
        second_run_table.publish(spark.range(1))
    assert list_subdirectories(output) == ["version=0", "version=3", "version=4"]


def test_owned_folder_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        OwnedFolder(spark, str(tmp_path))


def test_keyed_table_compaction_bounds_storage_growth(spark, output, monkeypatch):
    monkeypatch.setattr(KeyedTable, "fold_after", 2)
    table = KeyedTable(spark, output, schema(id=LONG), ["id"])
    table.start_with(spark.range(100, 101))
    for batch_id in range(9):
        # Each batch inserts its own ID and deletes the previous batch's ID.
        changes_df = spark.range(batch_id - 1, batch_id + 1, numPartitions=1)
        table.merge(changes_df.withColumn("deleted", col("id") < batch_id), batch_id)

    assert (ids(table.read()), ids(table.read(before=8))) == ([8, 100], [7, 100])
    assert list_subdirectories(f"{output}/snapshots") == ["batch_id=5", "batch_id=7"]
    assert list_subdirectories(f"{output}/changes") == [
        "batch_id=6",
        "batch_id=7",
        "batch_id=8",
    ]


def test_scratch_tables_are_removed_from_shared_folder_on_scope_exit(
    spark, shared_folder
):
    with scratch_scope():
        (path,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        assert list_data_files(shared_folder) == {Path(urlparse(path).path)}
    assert not list_data_files(shared_folder)


def test_materialized_result_survives_scratch_table_cleanup(spark, shared_folder):
    result_df = materialize_result(
        lambda: materialize(spark.range(3, numPartitions=1)).limit(2)
    )
    assert len(list_data_files(shared_folder)) == 1 and result_df.count() == 2


def test_shared_root_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda name, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(spark)


def test_materialize_preserves_session_config(spark, events):
    original_conf = spark.conf.getAll
    materialize(events(LOG_END))
    assert spark.conf.getAll == original_conf


def test_delta_append_sets_idempotency_and_merge_schema_options(
    spark, events, output, monkeypatch
):
    # Parquet replaces the Delta package here, so this tests the writer calls, not Delta itself.
    monkeypatch.setattr(DeltaBatchTable, "source", "parquet")
    calls, original_save = [], DataFrameWriter.save

    def spy_save(writer, *args, **options):
        calls.append(options)
        original_save(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    table = DeltaDailyBatchTable(spark, output, EVENTS)
    table.append(events(LOG_END - DAY), batch_id=3)
    table.append(events(LOG_END, first_id=1), batch_id=4)

    assert [(call["txnVersion"], call["mergeSchema"]) for call in calls] == [
        (3, True),
        (4, True),
    ]
    assert ids(table.read_since(LOG_END)) == ids(table.read_newest()) == [1]

    table.append(events(), batch_id=5)
    assert ids(table.read_newest()) == []


def test_lake_format_config_applies_to_session_streaming_and_lake_jobs(
    spark, tiny_shop, output, monkeypatch
):
    # Use ORC in place of Delta and stub the builder to return the active session unchanged.
    monkeypatch.setattr(DeltaBatchTable, "source", "orc")
    captured_options = {}

    def fake_get_or_create(builder):
        captured_options.update(builder._options)
        return spark

    monkeypatch.setattr(SparkSession.Builder, "getOrCreate", fake_get_or_create)
    build_session(settings={LAKE_FORMAT: "delta"})
    assert "Delta" in captured_options["spark.sql.extensions"]
    assert "Delta" in captured_options["spark.sql.catalog.spark_catalog"]

    with session_settings(spark, {LAKE_FORMAT: captured_options[LAKE_FORMAT]}):
        streamed_df = stream_retention_full(spark, tiny_shop, output=output)
        assert_same_rows(lake_retention_full(spark, output, now=LOG_END), streamed_df)
    assert not streamed_df.isEmpty() and not list_data_files(output)
