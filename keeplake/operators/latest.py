"""Deduplicate row versions to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from keeplake.schemas import Entity


def last_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key by ``order``. Other columns break ties, and nulls sort first.

    Uses an aggregation instead of a window so hot keys are partially aggregated before the shuffle.
    """
    return _deduplicate_by_key(rows, keys, order, F.max)


def first_by(rows: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the first row per key, using the same ordering as ``last_by``."""
    return _deduplicate_by_key(rows, keys, order, F.min)


def get_latest_rows(lake_df: DataFrame, entity: Entity) -> DataFrame:
    """Return the source columns of the latest ingested row per id in an append-only lake table."""
    valid_df = lake_df.filter(col(entity.key).isNotNull()).select(
        entity.lake_schema.fieldNames()
    )
    return last_by(valid_df, [entity.key], ["processed_at"]).select(entity.columns)


def _deduplicate_by_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*keys, *order)]
    return (
        rows.groupBy(*keys)
        .agg(agg_func(struct(*order, *other_cols)).alias("_row"))
        .select(*keys, "_row.*")
        .select(rows.columns)
    )
