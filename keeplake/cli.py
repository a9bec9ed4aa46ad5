"""Command-line interface. See ``python -m keeplake --help``."""

from __future__ import annotations

import argparse
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession

from keeplake.functions.times import utc_now
from keeplake.jobs import all_jobs
from keeplake.options import add_options, as_typed, options_to_kwargs, duration
from keeplake.plans.source.csv_check import round_trip_id_range
from keeplake.plans.source.sample_data import append_synthetic_messages
from keeplake.reporting import logger
from keeplake.schemas import ENTITIES
from keeplake.session import LAKE_FORMAT, build_session
from keeplake.sinks.formats import LAKE_FORMATS
from keeplake.sinks.plain import overwrite_table
from keeplake.sources import tables
from keeplake.sources.database import extract_tables
from keeplake.sources.replay import Replay
from keeplake.sources.topics import (
    DEFAULT_BATCH_BYTES,
    DEFAULT_BATCH_SIZE,
    ChangeSource,
    KafkaSource,
    StoredLog,
)
from keeplake.streaming.base import DEFAULT_INTERVAL
from keeplake.streaming.catalog import STREAMS
from keeplake.streaming.monitoring import ProgressLog

Command = Callable[[SparkSession, argparse.Namespace], None]

_BATCH_LIMITS = {
    "--batch-size": f"messages per batch from Kafka or a replay; default: {DEFAULT_BATCH_SIZE}",
    "--batch-bytes": f"bytes per batch of a followed log; default: {DEFAULT_BATCH_BYTES}",
    "--files-per-batch": "files per batch of a followed log",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logger.setLevel(logging.WARNING if options.quiet else logging.INFO)
    spark_conf = dict(options.conf)
    if getattr(options, "lake_format", None):
        spark_conf[LAKE_FORMAT] = options.lake_format
    options.command(build_session(master=options.master, settings=spark_conf), options)


def run(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a job on a data directory and show the result."""
    job_kwargs = options_to_kwargs(options, options.job)
    if "now" in job_kwargs:
        job_kwargs["now"] = job_kwargs["now"] or utc_now()
    result_df = options.job(spark, options.data, **job_kwargs)
    if options.save:
        result_df = overwrite_table(result_df, options.save)
    result_df.show(options.rows, truncate=False)


def stream(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a streaming job until it is interrupted."""
    source = resolve_change_source(spark, options)
    job = options.job(spark, options.output, **options_to_kwargs(options, options.job))
    job.checkpoint = options.checkpoint or job.checkpoint
    job.progress_observers.append(ProgressLog(job, source, options.interval).record)
    with _stop_on_signal() as stop_event:
        if options.replay:
            job.play(source, stop_event, None if options.once else options.interval)
        elif options.once:
            job.catch_up(source, stop_event)
        else:
            job.follow(source, stop_event, options.interval)
    logger.info("%s stopped", job.name)
    job.result().show(options.rows, truncate=False)


def resolve_change_source(
    spark: SparkSession, options: argparse.Namespace
) -> ChangeSource:
    """Build the streaming source, rejecting batch limits that do not apply to it."""
    if options.log:
        if options.batch_size:
            raise SystemExit(
                "--log is read in whole files: use --batch-bytes or --files-per-batch"
            )
        batch_bytes = options.batch_bytes or DEFAULT_BATCH_BYTES
        return StoredLog(options.log, options.files_per_batch, batch_bytes)
    if options.batch_bytes or options.files_per_batch:
        raise SystemExit("only --log is read in whole files: use --batch-size")
    batch_size = options.batch_size or DEFAULT_BATCH_SIZE
    if options.replay:
        return Replay(spark, options.replay, f"{options.output}/replay", batch_size)
    return KafkaSource(options.kafka, batch_size, dict(options.kafka_option))


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a SQL statement with the source tables registered as customers and orders."""
    for entity, df in zip(ENTITIES, tables.read_shop_tables(spark, options.data)):
        df.createOrReplaceTempView(entity.name)
    spark.sql(options.statement).show(options.rows, truncate=False)


def extract(spark: SparkSession, options: argparse.Namespace) -> None:
    """Extract both source tables from the database to a data directory, excluding card numbers."""
    extract_tables(
        spark, options.url, options.data, options.connections, dict(options.property)
    )


def generate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Append synthetic customers and orders to a stored log, once or at a fixed interval."""
    with _stop_on_signal() as stop_event:
        while True:
            append_synthetic_messages(
                spark,
                options.log,
                options.customers,
                utc_now(),
                options.seed,
                options.cancel_rate,
            )
            if options.every is None or stop_event.wait(options.every.total_seconds()):
                break


def csv_check(spark: SparkSession, options: argparse.Namespace) -> None:
    """Smoke-test a storage path by writing an ID range as CSV and counting the rows read back."""
    round_trip_id_range(spark, options.path, options.ids)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="keeplake", description="Durations are like 10s or 24h."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--quiet", action="store_true", help="hide reports and row previews"
    )
    _add_key_value_option(parser, "--conf", "a Spark setting")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(command: Command) -> argparse.ArgumentParser:
        return _add_subcommand(
            subparsers, command.__name__.replace("_", "-"), command=command
        )

    _add_job_subcommands(add_command(run))
    _add_stream_subcommands(add_command(stream))

    command = add_command(sql)
    command.add_argument("statement")
    command.add_argument(
        "--data", required=True, help="the folder with the source tables"
    )
    command.add_argument("--rows", type=int, default=20, help="result rows to show")

    command = add_command(extract)
    command.add_argument("url", help="the database's JDBC address")
    command.add_argument("data", help="the data folder to write")
    command.add_argument("--connections", type=int, default=8)
    _add_key_value_option(command, "--property", "a JDBC connection property")

    command = add_command(generate)
    command.add_argument("log", help="the folder of the stored log")
    command.add_argument("--customers", type=int, default=5)
    command.add_argument("--cancel-rate", type=float, default=0.2)
    command.add_argument("--seed", type=int, default=0)
    command.add_argument(
        "--every", type=duration, help="repeat at this interval until interrupted"
    )

    command = add_command(csv_check)
    command.add_argument("path", help="a folder whose content may be replaced")
    command.add_argument("--ids", type=int, default=5)
    return parser


def _add_job_subcommands(command: argparse.ArgumentParser) -> None:
    subparsers = command.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        parser = _add_subcommand(subparsers, name, job=job)
        parser.add_argument(
            "--data", required=True, help="the folder with the input tables"
        )
        parser.add_argument("--save", help="also write the result here as Parquet")
        parser.add_argument("--rows", type=int, default=20, help="result rows to show")
        _add_job_options(parser, job)


def _add_stream_subcommands(command: argparse.ArgumentParser) -> None:
    subparsers = command.add_subparsers(required=True, metavar="JOB")
    for name, job in STREAMS.items():
        parser = _add_subcommand(subparsers, name, job=job)
        source = parser.add_mutually_exclusive_group(required=True)
        source.add_argument(
            "--kafka", metavar="SERVERS", help="read the topics from Kafka"
        )
        source.add_argument(
            "--log", metavar="PATH", help="follow a stored log as files arrive"
        )
        source.add_argument(
            "--replay", metavar="PATH", help="play a stored log in sending order"
        )
        parser.add_argument(
            "--output", required=True, help="the folder for tables and progress"
        )
        parser.add_argument(
            "--checkpoint", help="another folder for the saved progress"
        )
        batch_limit = parser.add_mutually_exclusive_group()
        for flag, help_text in _BATCH_LIMITS.items():
            batch_limit.add_argument(flag, type=int, help=help_text)
        parser.add_argument(
            "--interval",
            type=duration,
            default=DEFAULT_INTERVAL,
            help=f"the time between batches; default: {as_typed(DEFAULT_INTERVAL)}",
        )
        parser.add_argument(
            "--once", action="store_true", help="process what is there, then end"
        )
        parser.add_argument(
            "--rows", type=int, default=10, help="result rows to show at the end"
        )
        _add_key_value_option(
            parser, "--kafka-option", "an option of Spark's Kafka source"
        )
        _add_job_options(parser, job)


def _add_job_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    parser.add_argument("--lake-format", choices=LAKE_FORMATS, help="default: parquet")
    add_options(parser, job)


def _add_subcommand(
    subparsers: argparse.Action, name: str, **defaults: Callable
) -> argparse.ArgumentParser:
    """Add a subcommand bound to one callable, using its docstring summary as the help text."""
    (function,) = defaults.values()
    summary = function.__doc__.splitlines()[0].replace("``", "")
    parser = subparsers.add_parser(name, help=summary, description=summary)
    parser.set_defaults(**defaults)
    return parser


def _add_key_value_option(
    parser: argparse.ArgumentParser, flag: str, help_text: str
) -> None:
    def pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    parser.add_argument(
        flag,
        type=pair,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=help_text,
    )


@contextmanager
def _stop_on_signal() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM to allow a graceful shutdown."""
    stop_event = threading.Event()
    previous_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for sig, handler in previous_handlers.items():
            signal.signal(sig, handler)
