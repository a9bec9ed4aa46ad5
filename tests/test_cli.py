import os
import signal

import pytest

from keeplake.cli import build_parser, resolve_change_source, main
from keeplake.functions.risk import RiskRules
from keeplake.functions.times import DAY, HOUR, SECOND
from keeplake.jobs import all_jobs
from keeplake.plans.lake.quality import quality_report
from keeplake.plans.retention.from_source import (
    batch_retention,
    retention_with_settings,
)
from keeplake.streaming.catalog import STREAMS
from keeplake.streaming.landing import Landing
from tests.support import assert_matches_reference_sql, assert_same_rows, records

# The fixture restores the log level after the CLI changes it.
pytestmark = pytest.mark.usefixtures("reports")


@pytest.fixture
def run_job(spark, shop, output):
    def run_and_read_output(*args):
        main(["run", *args, "--data", shop, "--save", output])
        return spark.read.parquet(output)

    return run_and_read_output


@pytest.mark.parametrize(
    ("command", "names"), [("run", all_jobs()), ("stream", STREAMS)]
)
def test_every_job_is_listed_and_has_help(capsys, command, names):
    parser = build_parser()
    for name in names:
        for args in ([command, "--help"], [command, name, "--help"]):
            with pytest.raises(SystemExit, match="0"):
                parser.parse_args(args)
            assert name in capsys.readouterr().out


def test_stream_default_batch_size_and_trigger_interval():
    options = build_parser().parse_args(
        "stream retention --kafka host:1 --output out".split()
    )
    batch_size = resolve_change_source(None, options).batch_size
    assert (batch_size, options.interval, options.now) == (1000, 10 * SECOND, None)


@pytest.mark.parametrize(
    "flags", ["--log log --batch-size 5", "--kafka host:1 --batch-bytes 5"]
)
def test_rejects_batch_limit_unsupported_by_source(flags):
    options = build_parser().parse_args(f"stream landing --output out {flags}".split())
    with pytest.raises(SystemExit, match="whole files"):
        resolve_change_source(None, options)


def test_rejects_duration_without_unit(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(
            "run batch_retention --data shop --lookback 24".split()
        )
    assert "needs a unit" in capsys.readouterr().err


def test_now_is_configurable_and_defaults_to_current_time(run_job, shop):
    retention_df = run_job("batch_retention", "--now", "2025-03-01T01:00+01")
    assert_matches_reference_sql(retention_df, batch_retention, shop)
    assert run_job("batch_retention").isEmpty()


def test_all_risk_thresholds_are_configurable(spark, run_job, shop):
    options = (
        "--now 2025-02-26 --lookback 3d --min-orders 1 --span-limit 6h --cancel-share-above 0.1 "
        "--product-limit 9 --recency-limit 2d --spellings cancel,CANCEL --no-whole-seconds"
    )
    rules = RiskRules(
        3 * DAY, 1, 6 * HOUR, 0.1, 9, 2 * DAY, ("cancel", "CANCEL"), False
    )
    expected_df = retention_with_settings(spark, shop, rules=rules)
    assert_same_rows(run_job("retention_with_settings", *options.split()), expected_df)


def test_sql_option_can_query_scoring_inputs(spark, run_job, shop):
    query = """
        SELECT customer_id, count(*) AS total_orders
        FROM recent_orders JOIN recent_customers USING (customer_id) GROUP BY customer_id
    """
    counts_df = run_job(
        "retention_with_settings", "--now", "2025-02-26", "--sql", query
    )
    assert_same_rows(
        counts_df, retention_with_settings(spark, shop).select(counts_df.columns)
    )


def test_generated_customers_trigger_retention_campaign_end_to_end(
    spark, tmp_path, output
):
    log_path = str(tmp_path / "log")
    for _ in range(2):
        main(["generate", log_path, "--customers", "40", "--cancel-rate", "0.9"])
    options = "--once --full-score --recency-limit 1h".split()
    main(["stream", "retention", "--log", log_path, "--output", output, *options])

    scores = records(spark.read.parquet(f"{output}/risk"))
    assert sorted(row["customer_id"] for row in scores) == list(range(1, 81))
    assert any(row["trigger_retention_campaign"] for row in scores)
    assert spark.read.parquet(f"{output}/progress").count() == 1

    # The stream's output is a valid input directory for the lake jobs.
    report = records(quality_report(spark, output))
    assert all(
        rule["violations"] == 0 and rule["rows_checked"] >= 80 for rule in report
    )


def test_sigterm_stops_stream_after_current_batch(
    spark, tiny_shop, output, monkeypatch
):
    original_write_batch = Landing.write_batch

    def write_batch_with_sigterm(landing, batch, batch_id):
        os.kill(os.getpid(), signal.SIGTERM)
        original_write_batch(landing, batch, batch_id)

    monkeypatch.setattr(Landing, "write_batch", write_batch_with_sigterm)
    path_args = ["--output", output, "--checkpoint", f"{output}-progress"]
    main(["stream", "landing", "--log", f"{tiny_shop}/change_log.parquet", *path_args])
    assert not spark.streams.active
    assert os.path.exists(f"{output}-progress/commits/0")


def test_job_requiring_raw_messages_rejects_replay_source(spark, tiny_shop, output):
    log_path = f"{tiny_shop}/change_log.parquet"
    with pytest.raises(ValueError, match="no raw messages"):
        main(["stream", "topic_counts", "--replay", log_path, "--output", output])


def test_sql_command_exposes_source_tables_without_card_numbers(
    spark, tiny_shop, capsys
):
    main(
        [
            "sql",
            "SELECT * FROM orders JOIN customers USING (customer_id)",
            "--data",
            tiny_shop,
        ]
    )
    stdout = capsys.readouterr().out
    assert (
        "membership_level" in stdout
        and "description" in stdout
        and "card_number" not in stdout
    )


def test_csv_check_writes_requested_number_of_ids(spark, output):
    main(["csv-check", output, "--ids", "12"])
    assert spark.read.csv(output).count() == 12
