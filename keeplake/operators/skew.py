"""Hot key detection and salted joins for skewed data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from keeplake.sinks.workspace import materialize

# Session config: the row count at which a key is considered hot and split across tasks.
HOT_KEY_ROWS = "spark.keeplake.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 50_000

# Any key outside the top 1,000 accounts for under 0.1 percent of the rows. It is handled as a
# regular key, which gives the same result.
_MAX_HOT_KEYS = 1000

# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 50

# Splits are hash-partitioned across tasks, so each task needs several to balance the load.
_SPLITS_PER_TASK = 8

_SALT = "_salt"


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the hot values of ``keys``, their estimated ``rows`` and split count (``ways``)."""

    keys: tuple[str, ...]
    fingerprints: tuple[int, ...] = ()
    rows: float = 0
    ways: int = 1

    def __bool__(self) -> bool:
        return bool(self.fingerprints)

    @property
    def is_hot(self) -> Column:
        return xxhash64(*self.keys).isin(*self.fingerprints)

    def rereadable(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if there are hot keys, as splitting adds extra passes."""
        return materialize(df) if self else df


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a Spark job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(df: DataFrame) -> bool:
    """Check whether the estimated size is within the session's auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return estimate_size_bytes(df) <= conf.autoBroadcastJoinThreshold()


def find_hot_keys(df: DataFrame, keys: str | Sequence[str]) -> HotKeys:
    """Detect hot keys from a sample. The estimate affects only partitioning, never results."""
    keys = _normalize_keys(keys)
    if is_broadcastable(df):
        return HotKeys(keys)
    conf = df.sparkSession.conf
    row_threshold = int(conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / row_threshold)
    frequent_keys = (
        df.sample(fraction=fraction, seed=0)
        .groupBy(xxhash64(*keys).alias("fingerprint"))
        .agg((count("*") / fraction).alias("estimate"))
        .filter(col("estimate") >= row_threshold)
        .orderBy(desc("estimate"))
        .take(_MAX_HOT_KEYS)
    )
    num_hot_rows = sum(key.estimate for key in frequent_keys)
    num_partitions = int(conf.get("spark.sql.shuffle.partitions"))
    num_splits = _SPLITS_PER_TASK * max(
        1, min(math.ceil(num_hot_rows / row_threshold), num_partitions)
    )
    return HotKeys(
        keys, tuple(key.fingerprint for key in frequent_keys), num_hot_rows, num_splits
    )


def lookup_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: str | Sequence[str],
    how: str = "inner",
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join a possibly skewed ``fact_df`` to a ``lookup_df`` with few rows per key.

    ``how`` is inner, left, semi or anti. If either side is small, this is a plain join. Otherwise
    hot key rows are salted with a content hash, which is deterministic across task retries, and
    only those keys' lookup rows are replicated. The hash covers every column of ``fact_df``, so
    select the required columns first.
    """
    if how not in ("inner", "left", "semi", "anti"):
        raise ValueError(f"a lookup join cannot be {how!r}")
    keys = list(_normalize_keys(keys))
    if is_broadcastable(lookup_df):
        return fact_df.join(lookup_df, keys, how)
    hot = find_hot_keys(fact_df, keys) if hot is None else hot
    if not hot:
        return fact_df.join(lookup_df, keys, how)
    salt = pmod(xxhash64(*fact_df.columns), lit(hot.ways)).cast("int")
    salted_df = fact_df.withColumn(_SALT, when(hot.is_hot, salt).otherwise(0))
    max_salt = when(hot.is_hot, hot.ways - 1).otherwise(0)
    replicated_df = lookup_df.withColumn(_SALT, explode(sequence(lit(0), max_salt)))
    return salted_df.join(replicated_df, [*keys, _SALT], how).drop(_SALT)


def _normalize_keys(keys: str | Sequence[str]) -> tuple[str, ...]:
    return (keys,) if isinstance(keys, str) else tuple(keys)
