"""Tests for per-micro-batch streaming behaviour, using small sets of synthetic messages."""

import itertools
import json
import threading
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from keeplake.cli import main
from keeplake.functions.times import DAY, HOUR, MINUTE, SECOND, utc_now
from keeplake.reporting import log_preview, report_counts
from keeplake.schemas import CUSTOMERS, ORDERS
from keeplake.streaming.alerts import CampaignAlerts, stream_campaign_alerts
from keeplake.streaming.all_tables import AllTablesLanding
from keeplake.streaming.landing import FULL_CUSTOMERS, SLIM_CUSTOMERS, Landing
from keeplake.streaming.monitoring import stream_progress_log
from keeplake.streaming.orders import CurrentOrders
from keeplake.streaming.recovery import stream_restart_recovery
from keeplake.streaming.retention import (
    RetentionStream,
    stream_caller_sql,
    stream_risk_history,
)
from keeplake.streaming.signups import IdleSignups
from keeplake.streaming.totals import CustomerTotals
from keeplake.streaming.windows import OrderSessions
from tests.awkward_shop import customer, make_message, order
from tests.support import (
    assert_same_rows,
    list_data_files,
    split_log,
    records,
    get_logged_values,
    run_sql,
    utc,
    write_shop,
)

NOON = utc("2025-02-28 12:00")

_offsets = itertools.count()


def signup(customer_id, created_at=NOON, **fields):
    return make_message(
        CUSTOMERS, next(_offsets), NOON, customer(customer_id, created_at, **fields)
    )


def make_order_message(order_id, customer_id, created_at=NOON, sent=NOON, **fields):
    return make_message(
        ORDERS, next(_offsets), sent, order(order_id, customer_id, created_at, **fields)
    )


def make_delete_message(order_id):
    return make_message(
        ORDERS, next(_offsets), NOON, {"order_id": order_id}, deleted=True
    )


@pytest.fixture
def after(log):
    """Process one batch without finalising the stream and return the selected result columns."""

    def run_batch(stream, messages, *columns):
        log.send(messages)
        stream.start(log.source).awaitTermination()
        rows = records(stream.result().select(*columns))
        return sorted(tuple(row.values()) for row in rows)

    return run_batch


def test_table_is_written_only_when_batch_has_matching_messages(spark, after, output):
    landing = Landing(spark, output)
    assert landing.result().count() == 0

    assert (
        after(
            landing,
            [make_order_message(1, 1) | {"topic": "postgres.public.Orders"}],
            "order_id",
        )
        == []
    )
    assert not list_data_files(output)

    assert after(landing, [make_order_message(1, 1)], "order_id") == [(1,)]
    assert not list_data_files(landing.tables[CUSTOMERS].folder.path)


def test_landing_logs_counts_and_preview_rows(spark, after, reports):
    after(
        Landing(spark), [*map(signup, range(7)), make_order_message(1, 1)], "order_id"
    )
    assert {"customers": 7, "orders": 1} in get_logged_values(reports.records)
    assert len(get_logged_values(reports.records, "row")) == 5 + 1


def test_rows_in_same_batch_share_processed_at(spark, after):
    landing = Landing(spark, routes=[FULL_CUSTOMERS])
    start_time = utc_now()
    after(landing, [signup(1), signup(2)], "customer_id")
    first, second, third = after(landing, [signup(3)], "processed_at")
    assert (start_time,) <= first == second < third


def test_landing_supports_schema_evolution_after_restart(spark, after, output):
    after(Landing(spark, output, routes=[SLIM_CUSTOMERS]), [signup(1)], "customer_id")
    evolved_landing = Landing(spark, output, routes=[FULL_CUSTOMERS])
    after(evolved_landing, [signup(2, birthday=NOON.date())], "customer_id")

    rows = records(
        evolved_landing.tables[CUSTOMERS].read_evolved().orderBy("customer_id")
    )
    actual = [(row["customer_created_at"], row["birthday"]) for row in rows]
    assert actual == [(NOON, None), (None, NOON.date())]


def test_new_checkpoint_cannot_overwrite_existing_tables(spark, after, output):
    after(Landing(spark, output), [make_order_message(1, 1)], "order_id")
    restarted_landing = Landing(spark, output)
    restarted_landing.checkpoint += "-new"
    with pytest.raises(ValueError, match="do not belong"):
        after(restarted_landing, [make_order_message(2, 1)], "order_id")


def test_follow_processes_batches_until_stop_event_is_set(spark, log):
    landing = Landing(spark)
    stop_event = threading.Event()
    batch_completed = threading.Semaphore(0)
    landing.progress_observers.append(lambda _: batch_completed.release())
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(landing.follow, log.source, stop_event, 0.2 * SECOND)
        try:
            for order_id in (1, 2):
                log.send([make_order_message(order_id, 1)])
                assert batch_completed.acquire(timeout=120)
            assert [query.name for query in spark.streams.active] == [
                landing.query_name
            ]
        finally:
            stop_event.set()
        future.result(timeout=120)
    assert not spark.streams.active
    assert landing.result().count() == 2


def test_two_instances_of_same_job_can_run_concurrently(spark, log):
    first_query = Landing(spark).start(log.source, MINUTE)
    try:
        assert first_query.name.startswith("landing")
        assert Landing(spark).catch_up(log.source).isEmpty()
    finally:
        first_query.stop()


def test_retention_stream_analyses_sliding_lookback_after_each_batch(
    spark, after, reports
):
    stream = RetentionStream(spark, now=NOON)
    columns = ("customer_id", "total_orders")
    assert after(stream, [make_order_message(1, 1)], *columns) == []
    assert after(
        stream, [signup(1), make_order_message(2, 1, NOON - DAY)], *columns
    ) == [(1, 2)]
    expected_counts = {"recent_customers": 1, "recent_orders": 2, "result_rows": 1}
    assert expected_counts in get_logged_values(reports.records)

    stream.now += HOUR
    assert after(stream, [], *columns) == [(1, 2)]
    late_and_expired_orders = [
        make_order_message(3, 1, NOON - HOUR),
        make_order_message(4, 1, NOON - DAY),
    ]
    assert after(stream, [signup(1), *late_and_expired_orders], *columns) == [
        (1, 2 * 2)
    ]

    history = records(stream.risk.history().orderBy("processed_batch_id"))
    batch_timestamps = [
        (row["processed_batch_id"], row["analysis_timestamp"]) for row in history
    ]
    assert batch_timestamps == [(1, NOON), (3, NOON + HOUR)]


def test_retention_stream_defaults_to_current_time(spark, after):
    now = utc_now()
    batch = [
        signup(1, now),
        make_order_message(1, 1, now),
        signup(2, now - 2 * DAY),
        make_order_message(2, 2, now),
    ]
    assert after(RetentionStream(spark), batch, "customer_id") == [(1,)]


def test_stale_upsert_does_not_restore_deleted_order(spark, after):
    stream = CurrentOrders(spark)
    stale_upsert = make_order_message(1, 1)
    tombstone = make_delete_message(1)
    assert after(stream, [tombstone], "order_id") == []
    assert after(stream, [stale_upsert], "order_id") == []
    assert after(stream, [make_order_message(1, 2)], "customer_id") == [(2,)]


def test_totals_retract_reassigned_and_deleted_orders(spark, after):
    stream = CustomerTotals(spark)
    columns = ("customer_id", "total_spent")
    infinity = float("inf")
    batch = [
        make_order_message(1, 1, cost=infinity),
        make_order_message(2, 1, cost=5.0),
    ]
    assert after(stream, batch, *columns) == [(1, infinity)]
    assert after(
        stream, [make_delete_message(1), make_order_message(2, 2, cost=6.0)], *columns
    ) == [(2, 6.0)]


def test_late_order_merges_two_sessions(spark, after):
    stream = OrderSessions(spark)
    batch = [
        make_order_message(1, 1, NOON - 2 * HOUR),
        make_order_message(2, 1, NOON + 2 * HOUR),
    ]
    assert after(stream, batch, "total_orders") == [(1,), (1,)]
    assert after(stream, [make_order_message(3, 1)], "total_orders") == [(3,)]


def test_late_order_permanently_removes_customer_from_idle_signups(spark, after):
    stream = IdleSignups(spark)
    assert after(
        stream, [signup(1), make_order_message(1, 1, NOON + 2 * HOUR)], "customer_id"
    ) == [(1,)]
    assert after(stream, [make_order_message(2, 1, NOON + HOUR)], "customer_id") == []
    assert after(stream, [signup(1)], "customer_id") == []


def test_alert_waits_for_all_messages_with_same_timestamp_and_is_sent_once(
    spark, after, output
):
    def make_orders(customer_id, first_order_id, count, **fields):
        return [
            make_order_message(first_order_id + n, customer_id, **fields)
            for n in range(count)
        ]

    def run_alerts_batch(messages):
        return after(
            CampaignAlerts(spark, output), messages, "customer_id", "total_orders"
        )

    cancelled_fields = {"description": "cancelled"}
    later = NOON + MINUTE
    first_batch = [
        signup(1),
        *make_orders(1, 10, 2, **cancelled_fields),
        signup(3),
        *make_orders(3, 30, 2, **cancelled_fields),
    ]
    assert run_alerts_batch(first_batch) == []
    later_cancellations = make_orders(
        1, 20, 1, created_at=later, sent=later, **cancelled_fields
    )
    assert run_alerts_batch([*make_orders(3, 40, 5), *later_cancellations]) == [(1, 2)]
    assert run_alerts_batch([make_order_message(50, 2, sent=later + HOUR)]) == [(1, 2)]


def test_out_of_order_message_still_triggers_alert(spark, after):
    alerts = CampaignAlerts(spark)
    later_message = make_order_message(9, 2, sent=NOON + HOUR)
    assert (
        after(
            alerts, [signup(1), make_order_message(1, 1), later_message], "alert_time"
        )
        == []
    )
    assert after(
        alerts, [make_order_message(2, 1, description="canceled")], "alert_time"
    ) == [(NOON,)]


@pytest.mark.parametrize(
    "stream", [CampaignAlerts, IdleSignups, OrderSessions, RetentionStream]
)
def test_extreme_timestamps_do_not_fail_stream(spark, log, stream):
    int64_bounds = (2**63 - 1, -(2**63))
    log.send(
        [
            *(signup(1, bound) for bound in int64_bounds),
            *(make_order_message(1, 1, bound) for bound in int64_bounds),
        ]
    )
    job, batches = stream(spark), []
    job.progress_observers.append(batches.append)
    job.catch_up(log.source).write.format("noop").mode("overwrite").save()
    assert [batch.numInputRows for batch in batches] == [4]


def test_restart_recovery_interrupts_job(spark, tiny_shop, reports):
    stream_restart_recovery(spark, tiny_shop)
    assert get_logged_values(reports.records)[-1]["stopped_in_batch"] is not None


def test_restart_recovery_logs_when_job_was_not_interrupted(spark, log, reports):
    log.send([make_order_message(1, 1)])
    stream_restart_recovery(spark, log.folder.parent)
    assert "never stopped" in reports.text


def at_risk(customer_id, event_time):
    signup_message = signup(customer_id, event_time) | {"msg_timestamp": event_time}
    cancelled_fields = {"sent": event_time, "description": "cancelled"}
    order_ids = (2 * customer_id, 2 * customer_id + 1)
    return [
        signup_message,
        *(
            make_order_message(n, customer_id, event_time, **cancelled_fields)
            for n in order_ids
        ),
    ]


@pytest.mark.parametrize("job", [stream_campaign_alerts, stream_risk_history])
def test_replay_resumed_after_log_append_matches_fresh_replay(spark, log, output, job):
    log.send(at_risk(1, NOON))
    assert job(spark, log.folder.parent, output=output).count() == 1
    log.send(at_risk(5, NOON + 9 * DAY))
    log.send(at_risk(3, NOON + HOUR))
    resumed_df, fresh_df = (
        job(spark, log.folder.parent, output=output_dir).drop("processed_batch_id")
        for output_dir in (output, None)
    )
    assert {row["customer_id"] for row in records(fresh_df)} == {1, 3, 5}
    assert_same_rows(resumed_df, fresh_df)


def test_replay_detects_new_messages_in_rewritten_file(spark, tmp_path, output):
    messages = []
    for day in range(2):
        messages += at_risk(2 * day + 1, NOON + 2 * day * DAY)
        shop = write_shop(tmp_path / "shop", change_log=messages)
        assert stream_risk_history(spark, shop, output=output).count() == day + 1


@pytest.mark.parametrize("source", ["--log", "--replay"])
def test_bounded_run_flushes_final_alert(spark, log, output, reports, source):
    log.send(at_risk(1, NOON))
    main(
        [
            "stream",
            "campaign_alerts",
            source,
            str(log.folder),
            "--output",
            output,
            "--once",
        ]
    )
    assert [
        row["customer_id"] for row in records(spark.read.parquet(f"{output}/outbox"))
    ] == [1]


def test_changing_caller_sql_preserves_previous_outputs(spark, log, output):
    def run_query(query):
        return records(
            stream_caller_sql(spark, log.folder.parent, sql=query, output=output)
        )

    log.send(
        [signup(1), make_order_message(1, 1), make_order_message(2, 1, NOON - DAY)]
    )
    with pytest.raises(AnalysisException):
        run_query("SELECT batch_id FROM recent_orders")
    assert [
        row["n"]
        for row in run_query("SELECT count(processed_at) AS n FROM recent_orders;")
    ] == [1]
    log.send([signup(2)])
    run_query(
        "WITH c AS (FROM recent_customers) SELECT count(*) AS n, '{x}' AS note FROM c -- new"
    )

    history_df = spark.read.parquet(f"{output}/risk", mergeSchema=True).orderBy(
        "processed_batch_id"
    )
    assert history_df.select("n", "note").collect() == [(1, None), (2, "{x}")]


def test_landing_discovers_new_topics_columns_and_types(spark, after, output):
    def make_topic_message(topic, payload, **field_types):
        fields = [
            {"field": name, "type": field_type}
            for name, field_type in field_types.items()
        ]
        value = json.dumps({"schema": {"fields": fields}, "payload": payload})
        return make_order_message(1, 1) | {"topic": topic, "msg_value": value.encode()}

    def land_and_profile(messages):
        columns = ("topic", "field_name", "column_type", "table_rows", "filled_rows")
        return after(
            AllTablesLanding(spark, output), messages, *columns, "distinct_values"
        )

    first_batch = [
        make_topic_message("shop.stock", {"n": 1, "unlisted": 2}, n="int32"),
        make_topic_message("bare", {"n": 1}),
    ]
    assert land_and_profile(first_batch) == [("shop.stock", "n", "bigint", 1, 1, 1)]
    edge_case_fields = {
        "n": "string",
        "N": "int8",
        "a.`b": "double",
        "batch_id": "boolean",
    }
    evolved_messages = [
        make_topic_message(
            "shop.stock", {"n": 1, "N": "x", "a.`b": "NaN"}, **edge_case_fields
        )
    ] * 2
    assert land_and_profile(
        [*evolved_messages, make_topic_message("Shop/Stock", {"n": 3}, n="int64")]
    ) == [
        ("Shop/Stock", "n", "bigint", 1, 1, 1),
        ("shop.stock", "N", "bigint", 3, 0, 0),
        ("shop.stock", "a.`b", "double", 3, 2, 1),
        ("shop.stock", "batch_id", "string", 3, 0, 0),
        ("shop.stock", "n", "bigint", 3, 1, 1),
        ("shop.stock", "n", "string", 3, 2, 1),
    ]
    stock_df = spark.read.parquet(f"{output}/tables/shop.stock", mergeSchema=True)
    assert stock_df.select("n").dropna().collect() == [(1,)]


def test_counts_and_previews_are_evaluated_when_logging_is_disabled(spark):
    failing_df = spark.range(1).filter("assert_true(id > 0) IS NULL")
    for action in (
        lambda: report_counts("", rows=failing_df),
        lambda: log_preview("", failing_df, 1),
    ):
        with pytest.raises(SparkRuntimeException):
            action()


def test_progress_log_accounts_for_every_message(spark, tiny_shop, log, output):
    def run_and_collect_progress():
        progress_df = stream_progress_log(
            spark, log.folder.parent, files_per_batch=1, output=output
        )
        return records(progress_df.orderBy("batch_id"))

    for part in split_log(tiny_shop, parts=3, shuffled=False):
        log.send(part)
    batches = run_and_collect_progress()
    topics = (CUSTOMERS.topic, ORDERS.topic)
    expected_backlog = run_sql(
        f"FROM change_log WHERE topic IN {topics}", tiny_shop
    ).num_rows

    assert [batch["batch_id"] for batch in batches] == list(range(len(batches)))
    assert (
        len(batches)
        > 1
        == len({(batch["query_name"], batch["run_id"]) for batch in batches})
    )
    for batch in batches:
        expected_backlog -= batch["input_rows"]
        assert batch["backlog"] == expected_backlog
        assert batch["keeps_up"] == (batch["duration_seconds"] <= 10)
    assert expected_backlog == 0

    log.send([make_order_message(1, 1)])
    log.send([make_order_message(2, 1), make_order_message(3, 1)])
    assert [
        (batch["input_rows"], batch["backlog"])
        for batch in run_and_collect_progress()[3:]
    ] == [(1, 2), (2, 0)]
