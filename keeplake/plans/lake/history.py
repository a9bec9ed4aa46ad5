"""Time travel and change feeds for append-only tables, based on ingestion time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, struct, when

from keeplake.functions.times import at
from keeplake.functions.values import explode_records
from keeplake.jobs import job
from keeplake.schemas import CUSTOMERS, ORDERS, Entity
from keeplake.sources import tables

# Default snapshot times for the jobs in this module.
WEEKLY_SNAPSHOT_TIMES = tuple(datetime(2025, 2, day, tzinfo=UTC) for day in (7, 14, 21))


def known_at(df: DataFrame, entity: Entity, moments: Sequence[datetime]) -> DataFrame:
    """Return the latest ingested row per key as of each timestamp in ``moments``."""
    states_by_key = _get_states_as_of(df, entity, moments)
    snapshots = [
        {"known_at": at(ts), "state": states_by_key.states[i]}
        for i, ts in enumerate(moments)
    ]
    return (
        states_by_key.select(entity.key, explode_records(*snapshots))
        .filter(col("state").isNotNull())
        .select("known_at", entity.key, "state.row.*", "state.processed_at")
    )


def compute_net_changes(
    df: DataFrame, entity: Entity, since: datetime, until: datetime
) -> DataFrame:
    """Return an insert for each new key, and before and after images for each updated key."""
    states_by_key = _get_states_as_of(df, entity, [since, until])
    before = states_by_key.states[0].row
    after = states_by_key.states[1].row
    row_images = explode_records(
        {"row": before, "change_type": "before"},
        {
            "row": after,
            "change_type": when(before.isNull(), "insert").otherwise("after"),
        },
    )
    return (
        states_by_key.filter(~before.eqNullSafe(after))
        .select(entity.key, row_images)
        .filter(col("row").isNotNull())
        .select(entity.key, "row.*", "change_type")
    )


def _get_states_as_of(
    df: DataFrame, entity: Entity, moments: Sequence[datetime]
) -> DataFrame:
    """Return an array of each key's state as of each timestamp, using one scan and one shuffle."""
    processed_at = col("processed_at")
    state = struct(processed_at, struct(*entity.attributes).alias("row"))
    return (
        df.filter(col(entity.key).isNotNull() & (processed_at <= at(max(moments))))
        .groupBy(entity.key)
        .agg(
            array(
                *(F.max(when(processed_at <= at(ts), state)) for ts in moments)
            ).alias("states")
        )
    )


@job
def lake_time_travel(
    spark: SparkSession,
    data_dir: str,
    *,
    moments: tuple[datetime, ...] = WEEKLY_SNAPSHOT_TIMES,
) -> DataFrame:
    """Return point-in-time snapshots of the lake's customers table."""
    return known_at(tables.lake_customers(spark, data_dir), CUSTOMERS, moments)


@job
def lake_change_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime = WEEKLY_SNAPSHOT_TIMES[-2],
    until: datetime = WEEKLY_SNAPSHOT_TIMES[-1],
) -> DataFrame:
    """Return the net changes to orders between two ingestion times, for downstream consumers."""
    return compute_net_changes(
        tables.lake_orders(spark, data_dir), ORDERS, since, until
    )
