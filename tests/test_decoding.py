"""Tests for the CDC wire format, using synthetic valid and malformed messages."""

import math
from datetime import date

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keeplake.functions.times import EPOCH, from_micros
from keeplake.operators.changes import decode, key_header, landed_rows, value_header
from keeplake.plans.cdc.health import detect_schema_drift
from keeplake.plans.cdc.messages import cdc_encode_snapshot, build_snapshot_messages
from keeplake.schemas import CARD_NUMBER, CUSTOMERS, ENTITIES, MESSAGES_SCHEMA, ORDERS
from keeplake.sources import tables
from keeplake.sources.topics import StoredLog
from keeplake.streaming.landing import FULL_ROUTES, Landing
from keeplake.streaming.quarantine import with_quarantine_reason
from tests.awkward_shop import CARD_PREFIX
from tests.support import assert_same_rows, frame, records, read_stored_bytes, utc

HEADERS = {
    "known schema": value_header(ORDERS.including(CARD_NUMBER)),
    "other schema": '{"schema": {"fields": []}, "payload": ',
    "no schema": '{"payload":',
}

# Maps each order message body (the text after the header) to its expected non-null decoded fields.
BODIES = {
    '{"order_id":1,"cost":199.99}}': {"order_id": 1, "cost": 199.99},
    ' { "cost" : 3 , "order_id" : -1 } }\n': {"order_id": -1, "cost": 3.0},
    '{"order_id":9223372036854775807}}': {"order_id": 2**63 - 1},
    '{"created_at":1719835200123456}}': {
        "created_at": utc("2024-07-01 12:00:00.123456")
    },
    '{"order_id":1,"cost":"-Infinity"}}': {"order_id": 1, "cost": -math.inf},
    '{"order_id":1,"unknown":{"order_id":2}},"after":[]}': {"order_id": 1},
    '{"product":7,"description":{"a":[true]}}}': {
        "product": "7",
        "description": '{"a":[true]}',
    },
    r'{"product":"é\"}}","description":""}}': {"product": 'é"}}', "description": ""},
    '{"order_id":1,"name":"of the other topic","birthday":"x"}}': {"order_id": 1},
    # A type mismatch nulls only the affected field.
    '{"order_id":"1","customer_id":2}}': {"customer_id": 2},
    '{"order_id":1.0,"customer_id":2}}': {"customer_id": 2},
    '{"order_id":9223372036854775808,"customer_id":2}}': {"customer_id": 2},
    '{"order_id":{"customer_id":9},"cost":[1],"customer_id":2}}': {"customer_id": 2},
    '{"cost":"1.5","created_at":"2025-02-28","customer_id":2}}': {"customer_id": 2},
    '{"cost":"+Infinity","created_at":true,"customer_id":2}}': {"customer_id": 2},
    # All fields are null if the message as a whole is not valid JSON.
    '{"order_id":1}': {},
    '{"order_id":1,"product":"cut of': {},
    '{"order_id":1}} and more': {},
    '{"order_id":1}}}': {},
    '{"order_id":1}},{}': {},
    '{"order_id":1}}{"payload":{}}': {},
    '{"order_id":1}}],"x":[1': {},
    '{"order_id":1}}],"closed":true} junk': {},
    '{"order_id":1}},{"closed":true}]} junk': {},
    '{"order_id":1}}]}': {},
    '{"order_id":1,}}': {},
    '{"order_id":1,"cost":NaN}}': {},
    '{"order_id":01}}': {},
    '{"order_id":1,"product":"raw\nbreak"}}': {},
    "{'order_id':1}}": {},
    # All fields are also null if the payload is not a JSON object.
    "null}": {},
    '[{"order_id":1}]}': {},
    r'"{\"order_id\":1}"}': {},
}

KEYS = {
    '{"order_id":12}}': 12,
    '{"order_id":0}}': 0,
    '{"order_id":-12}}': -12,
    '{"order_id":9223372036854775807}}': 2**63 - 1,
    '{ "order_id": 12 }}\n': 12,
    '{"order_id":9223372036854775808}}': None,
    '{"order_id":012}}': None,
    '{"order_id":"12"}}': None,
    '{"order_id":12}}x': None,
    '{"customer_id":12}}': None,
}


def messages(spark, column, json_values, entity=ORDERS):
    rows = [
        {
            column: text.encode(),
            "topic": entity.topic,
            "msg_offset": offset,
            "msg_timestamp": EPOCH,
        }
        for offset, text in enumerate(json_values)
    ]
    return frame(spark, rows, MESSAGES_SCHEMA)


@pytest.mark.parametrize("header", HEADERS.values(), ids=HEADERS)
def test_decodes_message_values(spark, header):
    decoded_df = decode(
        messages(spark, "msg_value", [header + body for body in BODIES])
    )
    rows = records(
        decoded_df.orderBy("msg_offset").select(*ORDERS.columns, "name", "birthday")
    )
    non_null_fields = [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]
    assert dict(zip(BODIES, non_null_fields)) == BODIES


@pytest.mark.parametrize(
    "header",
    [key_header(ORDERS), HEADERS["other schema"]],
    ids=["known schema", "other schema"],
)
def test_decodes_message_keys(spark, header):
    decoded_df = decode(messages(spark, "msg_key", [header + body for body in KEYS]))
    key_ids = [row["key_id"] for row in records(decoded_df.orderBy("msg_offset"))]
    assert dict(zip(KEYS, key_ids)) == KEYS


def test_unbalanced_brackets_are_quarantined_as_invalid_json(spark):
    valid_json = '{"payload":{"order_id":1}}'
    suffixes = ('],"x":[1', '],"closed":true} junk', "]}", ",1", ",")
    reasons = {valid_json + suffix: "not_json" for suffix in suffixes}
    reasons |= {
        valid_json: "missing_field",
        "5": "no_payload",
        "[1]": "no_payload",
        "": "not_json",
    }
    result_df = with_quarantine_reason(messages(spark, "msg_value", reasons)).orderBy(
        "msg_offset"
    )
    assert [row["reason"] for row in records(result_df)] == list(reasons.values())


def test_decodes_birthday_from_epoch_days(spark):
    json_values = [
        f'{{"payload":{{"birthday":{days}}}}}' for days in (7305, -1, '"1990-01-01"')
    ]
    decoded_df = decode(messages(spark, "msg_value", json_values, CUSTOMERS)).orderBy(
        "msg_offset"
    )
    birthdays = [row["birthday"] for row in records(decoded_df)]
    assert birthdays == [date(1990, 1, 1), date(1969, 12, 31), None]


def test_drift_detection_finds_schema_at_any_position_in_valid_json(spark):
    def make_schema_fragment(field_name):
        return f'"schema":{{"fields":[{{"type":"string","field":"{field_name}"}}]'

    json_values = [
        "{" + make_schema_fragment("usual") + '},"payload":{}}',
        '{"payload":{},' + make_schema_fragment("last") + "}}",
        '{"id":1,"payload":{},' + make_schema_fragment("behind_the_payload") + "}}",
        "{" + make_schema_fragment("nested_payload") + ',"payload":1},"payload":{}}',
        "{" + make_schema_fragment("no_payload") + "}}",
        "{" + make_schema_fragment("cut_off") + '},"payload":{',
        "{" + make_schema_fragment("broken_head") + '}},"payload":{}}',
    ]
    drift_df = detect_schema_drift(messages(spark, "msg_value", json_values))
    field_names = {row["field_name"] for row in records(drift_df)}
    assert field_names == {
        "usual",
        "last",
        "behind_the_payload",
        "nested_payload",
        "no_payload",
    }


ids = st.integers(-(2**63), 2**63 - 1)
order_strategy = st.fixed_dictionaries(
    {"order_id": ids},
    optional={
        "customer_id": ids,
        "product": st.text(),
        "cost": st.floats(),
        "description": st.text(),
        "created_at": st.integers(-(10**15), 10**16).map(from_micros),
    },
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(order_strategy, min_size=25, unique_by=lambda row: row["order_id"]))
def test_encode_decode_round_trip(spark, rows):
    orders_df = frame(spark, rows, ORDERS.schema)
    decoded_df = landed_rows(
        decode(build_snapshot_messages(orders_df, ORDERS, EPOCH)), ORDERS
    )
    assert repr(records(decoded_df.orderBy("order_id"))) == repr(
        records(orders_df.orderBy("order_id"))
    )


def test_landing_rebuilds_source_tables_from_snapshot(spark, awkward_shop, output):
    snapshot = records(cdc_encode_snapshot(spark, awkward_shop, output=output))
    landing = Landing(spark, routes=FULL_ROUTES)
    landing.catch_up(StoredLog.in_folder(output))

    for entity, source_df in zip(
        ENTITIES, tables.read_shop_tables(spark, awkward_shop)
    ):
        assert_same_rows(
            landing.tables[entity].read().select(entity.columns), source_df
        )
    positions = {
        (row["topic"], row["msg_partition"], row["msg_offset"]) for row in snapshot
    }
    assert len(positions) == len(snapshot)
    assert all(partition >= 0 and offset >= 0 for _, partition, offset in positions)
    assert all(row["msg_key"].endswith(f'_id":{row["row_id"]}}}}}') for row in snapshot)
    assert CARD_PREFIX.encode() not in read_stored_bytes(output)
