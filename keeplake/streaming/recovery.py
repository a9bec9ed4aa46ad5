"""Fault injection to verify recovery from a partially written batch on real storage."""

from __future__ import annotations

from datetime import timedelta
from functools import reduce

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from keeplake.jobs import job
from keeplake.reporting import logger, report
from keeplake.schemas import CUSTOMERS, ORDERS, Entity
from keeplake.sinks.workspace import resolve_output_folder
from keeplake.sources.replay import Replay
from keeplake.sources.tables import table_path
from keeplake.streaming.landing import Landing


class _InterruptedLanding(Landing):
    """Fails between the customers and orders writes of the first batch that contains both."""

    stopped_in: int | None = None

    def append(self, entity: Entity, df: DataFrame, batch_id: int) -> None:
        if entity == ORDERS and batch_id == self.tables[CUSTOMERS].last_batch():
            self.stopped_in = batch_id
            raise RuntimeError("the recovery drill stops the job here on purpose")
        super().append(entity, df, batch_id)


def simulate_failure_recovery(
    spark: SparkSession, replay: Replay, folder: str
) -> Landing:
    """Fail a landing job between writes, resume it, then verify that another restart is a no-op."""
    interrupted_job = _InterruptedLanding(spark, folder)
    try:
        interrupted_job.play(replay)
    except StreamingQueryException:
        if interrupted_job.stopped_in is None:
            raise
    if interrupted_job.stopped_in is None:
        logger.warning(
            "recovery drill: no new batch had both topics, so the job was never stopped"
        )

    resumed_job = Landing(spark, folder)
    resumed_job.play(replay)

    def get_table_stats() -> list[tuple[int, int]]:
        return [
            (table.last_batch(), table.read().count())
            for table in resumed_job.tables.values()
        ]

    stats_before_restart = get_table_stats()
    resumed_job.catch_up(replay)
    if get_table_stats() != stats_before_restart:
        raise RuntimeError("a start without new input changed the lake tables")
    report("recovery drill", stopped_in_batch=interrupted_job.stopped_in)
    return resumed_job


@job
def stream_restart_recovery(
    spark: SparkSession,
    data_dir: str,
    *,
    step: timedelta = timedelta(days=3),
    output: str | None = None,
) -> DataFrame:
    """Simulate failure and recovery over the log, then count ingested rows per table and ID."""
    folder = resolve_output_folder(spark, output)
    replay = Replay(spark, table_path(data_dir, "change_log"), f"{folder}/replay", step)
    count_dfs = (
        table.read()
        .groupBy(lit(entity.name).alias("table_name"), col(entity.key).alias("row_id"))
        .agg(count("*").alias("landed_rows"))
        for entity, table in simulate_failure_recovery(
            spark, replay, folder
        ).tables.items()
    )
    return reduce(DataFrame.union, count_dfs)
