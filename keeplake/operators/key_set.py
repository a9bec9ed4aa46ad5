"""Filter a large table to the keys affected by a batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftright, struct

from keeplake.operators.skew import estimate_size_bytes, lookup_join
from keeplake.schemas import LONG
from keeplake.sinks.workspace import materialize

_KEY = "_key"

# Maximum number of keys collected to the driver. Larger sets are first bucketed to fit this limit.
_MAX_CELLS = 1 << 14

# Range predicates add planning time, so allow about one per this many bytes of skippable data.
_BYTES_PER_RANGE = 256 << 10
_MIN_RANGES, _MAX_RANGES = 16, 1024

_Range = tuple[int, int]


class KeySet:
    """A set of distinct keys for filtering DataFrames with null-safe equality.

    The keys are materialized so Spark knows their size and can broadcast small sets. The values of
    each integer column are also pushed down to the scan as a bounded number of range predicates.
    If the table is sorted by such a column, Parquet reads only the pages around the keys, even when
    the keys are far apart.
    """

    def __init__(self, keys_df: DataFrame):
        self.columns = keys_df.columns
        self.keys = materialize(keys_df.distinct())
        self._cells = _compute_key_ranges(self.keys)

    def select_from(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the set."""
        max_ranges = min(
            max(estimate_size_bytes(df) // _BYTES_PER_RANGE, _MIN_RANGES), _MAX_RANGES
        )
        for name, (buckets, has_null) in self._cells.items():
            predicate = (
                _build_range_predicate(name, _merge_into_ranges(buckets, max_ranges))
                if buckets
                else "false"
            )
            df = df.filter(f"{predicate} OR {name} IS NULL" if has_null else predicate)
        return null_safe_semi_join(df, self.keys)


def null_safe_semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Semi-join ``df`` on all columns of ``keys_df``, treating nulls as equal."""
    join_key = struct(*keys_df.columns).alias(_KEY)
    return lookup_join(
        df.select("*", join_key), keys_df.select(join_key), _KEY, "semi"
    ).drop(_KEY)


def _compute_key_ranges(keys_df: DataFrame) -> dict[str, tuple[list[_Range], bool]]:
    """Map each integer column to sorted ranges covering its values and whether it has nulls."""
    long_cols = [field.name for field in keys_df.schema if field.dataType == LONG]
    for shift in range(0, 64, 8) if long_cols else ():
        bucketed_df = keys_df.select(
            *(shiftright(name, shift).alias(name) for name in long_cols)
        )
        collected = (
            (bucketed_df.distinct() if shift else bucketed_df)
            .limit(_MAX_CELLS + 1)
            .toArrow()
        )
        if len(collected) <= _MAX_CELLS:
            buckets = {
                name: sorted(collected[name].drop_null().unique().to_pylist())
                for name in long_cols
            }
            return {
                name: (
                    [(b << shift, (b + 1 << shift) - 1) for b in bucket_ids],
                    collected[name].null_count > 0,
                )
                for name, bucket_ids in buckets.items()
            }
    return {}


def _merge_into_ranges(buckets: Sequence[_Range], max_ranges: int) -> list[_Range]:
    """Merge buckets into at most ``max_ranges`` ranges, splitting at the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1][1] - buckets[i][0]
    )
    splits = sorted(
        i
        for i in indices_by_gap[: max_ranges - 1]
        if buckets[i][0] > buckets[i - 1][1] + 1
    )
    return [
        (buckets[start][0], buckets[end - 1][1])
        for start, end in zip([0, *splits], [*splits, len(buckets)])
    ]


def _build_range_predicate(col_name: str, ranges: Sequence[_Range]) -> str:
    """Build a SQL predicate for sorted ranges, nested so it evaluates as a binary search."""
    if len(ranges) == 1:
        return f"({col_name} >= {ranges[0][0]}L AND {col_name} <= {ranges[0][1]}L)"
    low = ranges[: len(ranges) // 2]
    high = ranges[len(ranges) // 2 :]
    below = f"{col_name} < {high[0][0]}L"
    above = f"{col_name} > {low[-1][1]}L"
    return f"({below} AND {_build_range_predicate(col_name, low)} OR {above} AND {_build_range_predicate(col_name, high)})"
