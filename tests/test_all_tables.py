"""Resource usage and output of AllTablesLanding, using synthetic valid and malformed messages."""

import json
import random
import re

import pyarrow.parquet as pq

from keeplake.schemas import MESSAGES_SCHEMA
from keeplake.sources.topics import StoredLog
from keeplake.streaming.all_tables import AllTablesLanding
from tests.support import (
    to_arrow_table,
    list_data_files,
    get_physical_plan,
    records,
    get_logged_values,
    session_settings,
    utc,
)

TOPIC = "shop.stock"


def make_schema_json(*extra_fields):
    fields = [{"field": name, "type": "int64"} for name in ("n", *extra_fields)]
    return '"schema":' + json.dumps({"fields": fields})


def sent(offset, value):
    return {
        "msg_value": value.encode(),
        "topic": TOPIC,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_timestamp": utc("2025-02-28 12:00"),
    }


def stock(n, schema_json=make_schema_json(), **extra_payload):
    return sent(
        n, f'{{{schema_json},"payload":{json.dumps({"n": n, **extra_payload})}}}'
    )


def test_cached_batch_does_not_duplicate_schema_per_message(
    spark, log, output, monkeypatch
):
    def get_cached_rdd_sizes():
        storage_info = spark.sparkContext._jsc.sc().getRDDStorageInfo()
        return {rdd.id(): rdd.memSize() + rdd.diskSize() for rdd in storage_info}

    initial_sizes = get_cached_rdd_sizes()
    batch_sizes = {}
    monkeypatch.setattr(
        "keeplake.streaming.all_tables.report",
        lambda *_, **__: batch_sizes.update(get_cached_rdd_sizes()),
    )
    wide_schema = make_schema_json(*(f"shelf_{k}" for k in range(20)))
    messages = [stock(n, wide_schema) for n in range(5000)]
    log.send(messages)
    profile_df = AllTablesLanding(spark, output).catch_up(log.source)

    assert profile_df.filter("field_name = 'n'").first().distinct_values == len(
        messages
    )
    cached_bytes = sum(
        size for rdd_id, size in batch_sizes.items() if rdd_id not in initial_sizes
    )
    assert (
        0 < cached_bytes < sum(len(message["msg_value"]) for message in messages) / 10
    )


def test_large_log_is_split_into_small_partitions_regardless_of_core_count(
    spark, log, output
):
    rng = random.Random(0)
    messages = [stock(n, note=rng.randbytes(5000).hex()) for n in range(4500)]
    table = to_arrow_table(messages, MESSAGES_SCHEMA)
    pq.write_table(
        table, log.folder / "0.parquet", row_group_size=100, compression="none"
    )
    with session_settings(spark, {"spark.sql.files.minPartitionNum": "1"}):
        AllTablesLanding(spark, output).catch_up(StoredLog(str(log.folder)))

    rows_per_task = [
        pq.read_metadata(path).num_rows
        for path in list_data_files(f"{output}/tables/{TOPIC}")
    ]
    assert sum(rows_per_task) == len(messages) > 2 * max(rows_per_task)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes", None) is None


def test_compaction_merges_small_batches_and_skips_large_ones(
    spark, log, output, monkeypatch
):
    monkeypatch.setattr("keeplake.sinks.batches.BatchTable.merge_after", 2)
    monkeypatch.setattr("keeplake.streaming.all_tables._MAX_ROWS_TO_MERGE", 1)
    for batch in ([0], [1, 2], [3], [4]):
        log.send([stock(n) for n in batch])
    profile_df = AllTablesLanding(spark, output).catch_up(log.source)

    assert profile_df.select("table_rows", "distinct_values").collect() == [(5, 5)]
    files = (
        pq.read_table(path) for path in list_data_files(f"{output}/tables/{TOPIC}")
    )
    assert sorted(sorted(file["n"].to_pylist()) for file in files) == [
        [0, 3],
        [1, 2],
        [4],
    ]


def test_payload_parsing_ignores_schema_position_but_requires_valid_json(
    spark, log, output
):
    expected_by_json = {
        '{SCHEMA,"payload":{"n":1}}': 1,
        '{"payload":{"n":2},SCHEMA}': 2,
        '{"a":0,"payload":{"n":3},SCHEMA}': 3,
        '{SCHEMA,"payload": {"n":4}}': 4,
        '{"a":{"b":0,"payload":{"n":0}},SCHEMA,"payload":{"n":5}}': 5,
        '{SCHEMA,"payload":{"n":6,"payload":{"n":0}}}': 6,
        '{"payload":{"n":0},SCHEMA,"payload":{"n":7}}': 7,
        '{"payload":{"n":8},SCHEMA,"payload":0}': 8,
        '{"é":"ü",SCHEMA,"payload":{"n":9}}': 9,
        '{SCHEMA,,"payload":{"n":1}}': None,
        '{SCHEMA,"a":{"b":0,"payload":{"n":1}}': None,
        '{SCHEMA,"payload":{"n":1}': None,
        '{SCHEMA,"payload":{"n":1}}x': None,
    }
    log.send(
        [
            sent(k, text.replace("SCHEMA", make_schema_json()))
            for k, text in enumerate(expected_by_json)
        ]
    )
    landing = AllTablesLanding(spark, output)
    landing.catch_up(log.source)

    landed_df = (
        landing.table(TOPIC, landing.columns()[TOPIC]).read().orderBy("msg_offset")
    )
    assert [row["n"] for row in records(landed_df)] == list(expected_by_json.values())


def test_profile_shares_one_final_aggregation_and_does_not_shuffle_by_field_name(
    spark, log, output
):
    log.send([stock(n) | {"topic": f"shop.t{n % 3}"} for n in range(6)])
    profile_df = AllTablesLanding(spark, output).catch_up(log.source)

    shuffles = re.findall(
        r"Arguments: hashpartitioning.*", get_physical_plan(profile_df)
    )
    assert len(shuffles) == 3 + 1 and not any("field_name" in keys for keys in shuffles)
    distinct_counts = profile_df.select("topic", "distinct_values").collect()
    assert sorted(distinct_counts) == [(f"shop.t{n}", 2) for n in range(3)]


def test_profile_counts_edge_case_duplicate_and_null_values(
    spark, log, output, reports
):
    fields = [
        {"field": "day", "type": "int32", "name": "time.Date"},
        {"field": "x", "type": "double"},
        {"field": "note", "type": "string"},
    ]
    # The last row's date is outside the timestamp range.
    values = [(1, 0.0, ""), (1, -0.0, "1"), (-1, "NaN", None), (2**31 - 1, "NaN", "1")]
    payloads = [dict(zip(("day", "x", "note"), row)) for row in values]
    json_values = [
        json.dumps({"schema": {"fields": fields}, "payload": row}) for row in payloads
    ]
    messages = [sent(n, text) for n, text in enumerate([*json_values, "", "{"])]
    log.send(
        [
            *messages,
            messages[0],
            sent(0, "") | {"topic": "shop.bare", "msg_value": None},
        ]
    )
    profile_df = (
        AllTablesLanding(spark, output).catch_up(log.source).orderBy("field_name")
    )

    assert [tuple(row.values()) for row in records(profile_df)] == [
        (TOPIC, "day", "date", 7, 5, 3, utc("1969-12-31"), utc("1970-01-02")),
        (TOPIC, "note", "string", 7, 4, 2, None, None),
        (TOPIC, "x", "double", 7, 5, 2, None, None),
    ]
    row_counts = {
        entry["topic"]: entry["rows"]
        for entry in get_logged_values(reports.records)
        if "topic" in entry
    }
    assert row_counts == {TOPIC: 7, "shop.bare": 1}


def test_profile_is_empty_when_no_message_has_a_schema(spark, log, output):
    log.send([sent(0, "{}")])
    assert AllTablesLanding(spark, output).catch_up(log.source).collect() == []
