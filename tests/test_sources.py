"""Test the Kafka, JDBC and replay sources.

No broker or database is started. Spark's Kafka and JDBC readers are replaced with fakes that
record the requested options and queries and return data from Parquet files.
"""

import json
import threading
from types import SimpleNamespace

from pyspark.sql import DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from keeplake.operators.changes import decode
from keeplake.schemas import CARD_NUMBER, ENTITIES
from keeplake.sources import tables
from keeplake.sources.database import extract_tables
from keeplake.sources.replay import Replay
from keeplake.sources.topics import KafkaSource, StoredLog
from keeplake.streaming.landing import Landing, stream_land_orders
from tests.support import assert_matches_reference_sql, assert_same_rows


def test_kafka_source_reads_from_earliest_offsets_with_rate_limit(
    spark, tiny_shop, monkeypatch
):
    kafka_columns = (
        "key",
        "value",
        "topic",
        "partition",
        "offset",
        "timestamp",
        "timestampType",
    )
    kafka_df = StoredLog.in_folder(tiny_shop).messages(spark).toDF(*kafka_columns)
    captured_options = {}

    def record_options(reader, **options):
        captured_options.update(options)
        return reader

    monkeypatch.setattr(DataStreamReader, "options", record_options)
    monkeypatch.setattr(DataStreamReader, "load", lambda reader: kafka_df)

    landed_df = Landing(spark).catch_up(KafkaSource("broker.invalid:9092"))
    assert_matches_reference_sql(landed_df, stream_land_orders, tiny_shop)
    assert captured_options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "postgres.public.customers,postgres.public.orders",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": 1000,
    }


def test_kafka_backlog_sums_offset_lag_across_partitions():
    offsets = {
        "endOffset": {"a": {"0": 5, "1": 7}},
        "latestOffset": {"a": {"0": 6, "1": 17}},
    }
    progress = SimpleNamespace(json=json.dumps({"sources": [offsets]}))
    assert KafkaSource("broker.invalid:9092").backlog(progress) == 11


def test_jdbc_extract_partitions_by_key_and_excludes_card_numbers(
    spark, tiny_shop, output, monkeypatch
):
    db_session, queries = spark.newSession(), []
    for entity in ENTITIES:
        entity_df = db_session.read.parquet(
            tables.table_path(tiny_shop, f"shop_{entity.name}")
        )
        entity_df.createTempView(entity.name)

    def fake_jdbc(reader, url, table, *partition_args, properties):
        queries.append((table, partition_args))
        return db_session.sql(f"SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    extract_tables(spark, "jdbc:stand-in", output, connections=3)

    for extracted_df, source_df in zip(
        *(tables.read_shop_tables(spark, folder) for folder in (output, tiny_shop))
    ):
        assert_same_rows(extracted_df, source_df)
    partition_specs = [(args[0], args[-1]) for _, args in queries if args]
    assert partition_specs == [("customer_id", 3), ("order_id", 3)]
    assert not [query for query, _ in queries if CARD_NUMBER in query or "*" in query]


def test_replay_with_fixed_batch_size_resumes_after_stop(spark, tiny_shop, output):
    log_path = tables.table_path(tiny_shop, "change_log")
    batch_sizes = []
    stop_event = threading.Event()
    stop_event.set()
    for stop_signal, expected_batch_count in ((stop_event, 1), (None, 3)):
        landing = Landing(spark, output)
        landing.progress_observers.append(
            lambda progress: batch_sizes.append(progress.numInputRows)
        )
        landed_df = landing.play(
            Replay(spark, log_path, f"{output}/replay", step=300), stop_signal
        )
        assert len(batch_sizes) == expected_batch_count

    assert batch_sizes == [
        300,
        300,
        decode(tables.read_log(spark, log_path)).count() - 600,
    ]
    assert_matches_reference_sql(landed_df, stream_land_orders, tiny_shop)
