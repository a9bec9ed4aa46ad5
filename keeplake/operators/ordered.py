"""Skew-tolerant window functions: lag, lead and running aggregates per key.

A standard window sorts all rows of a key in one task. ``with_window_columns`` uses one for regular
keys, but range-partitions a hot key's rows into blocks of similar size. Each block is evaluated
independently, and one summary row per block propagates the result across block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    greatest,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from keeplake.functions.values import (
    ColumnOrName,
    column,
    with_pushdown_barrier,
    null_as_zero,
)
from keeplake.operators.skew import HotKeys, find_hot_keys

_BLOCK = "_block"
_CARRY = "_carry"
_POSITION = "_place"

# Every Nth row of a sorted sample becomes a boundary, which keeps the blocks similar in size.
_SAMPLES_PER_BOUNDARY = 16
_MAX_BOUNDARIES = 1 << 14

_TIMESTAMP_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
}


@dataclass(frozen=True)
class BlockWindowFunction:
    """A window function that can be computed block by block.

    ``over`` is the window function itself. ``summarize`` aggregates a block's values, given their
    positions, into the single value other blocks need. ``combine`` merges the block-local result
    with the result of ``over`` on the other blocks' summaries, which is null for an unsplit key.
    """

    value: Column
    over: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def previous(value: ColumnOrName) -> BlockWindowFunction:
    """Build a window function for the last non-null value in the preceding rows."""
    return BlockWindowFunction(
        column(value),
        over=lambda x, window: last(x, ignorenulls=True).over(
            _preceding_rows_frame(window)
        ),
        summarize=lambda x, position: max_by(x, when(x.isNotNull(), position)),
        combine=coalesce,
    )


def following(value: ColumnOrName) -> BlockWindowFunction:
    """Build a window function for the next row's value (lead). ``value`` must be non-null."""
    return BlockWindowFunction(
        column(value),
        over=lambda x, window: lead(x).over(window),
        summarize=min_by,
        combine=coalesce,
    )


def sum_before(value: ColumnOrName) -> BlockWindowFunction:
    """Build a running sum over the preceding rows, which is 0 for the first row."""
    return BlockWindowFunction(
        column(value),
        over=lambda x, window: null_as_zero(
            F.sum(x).over(_preceding_rows_frame(window))
        ),
        summarize=lambda x, _: F.sum(x),
        combine=lambda local_sum, carry: local_sum + null_as_zero(carry),
    )


def min_before(value: ColumnOrName) -> BlockWindowFunction:
    """Build a running minimum over the preceding rows."""
    return BlockWindowFunction(
        column(value),
        over=lambda x, window: F.min(x).over(_preceding_rows_frame(window)),
        summarize=lambda x, _: F.min(x),
        combine=least,
    )


def max_before(value: ColumnOrName) -> BlockWindowFunction:
    """Build a running maximum over the preceding rows."""
    return BlockWindowFunction(
        column(value),
        over=lambda x, window: F.max(x).over(_preceding_rows_frame(window)),
        summarize=lambda x, _: F.max(x),
        combine=greatest,
    )


def with_window_columns(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_funcs: Mapping[str, BlockWindowFunction],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add one column per window function, partitioned by ``keys`` in ascending ``order``.

    Rows that tie on ``order`` stay in one block, so the ordering should be unique within a key.
    Passing ``hot`` skips a sampling pass over ``df``; it may cover a subset of the key columns.
    With hot keys ``df`` is read three times, so pass expensive inputs through ``hot.rereadable``.
    """
    hot = find_hot_keys(df, keys) if hot is None else hot
    if not hot:
        return _apply_windows(df, keys, order, window_funcs)
    return _apply_windows_by_block(df, keys, order, window_funcs, hot)


def with_row_number(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a zero-based row number in ascending ``order``, treating the table as one hot key."""
    single_key_df = df.withColumn("_table", lit(0))
    return with_window_columns(
        single_key_df, ["_table"], order, {output_col: sum_before(lit(1))}
    ).drop("_table")


def as_of_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    on: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its ``on`` value.

    ``on`` must be non-null in ``right_df``; ties go to the row that sorts last by its remaining
    columns. Unmatched left rows get nulls. Both sides are unioned into one timeline, so a left row
    never fans out to multiple right rows.
    """
    value_cols = [name for name in right_df.columns if name not in (*keys, on)]
    # Nulls sort first, so a right row precedes the left rows it ties with. The hash lets left rows
    # with the same ``on`` value be split across blocks.
    timeline = left_df.withColumn("_tie", F.hash(*left_df.columns)).unionByName(
        right_df.select(*keys, on, struct(*value_cols).alias("_state")),
        allowMissingColumns=True,
    )
    return (
        with_window_columns(
            timeline, keys, [on, "_tie", "_state"], {"_known": previous("_state")}, hot
        )
        .filter(col("_tie").isNotNull())
        .select(*left_df.columns, "_known.*")
    )


def _preceding_rows_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _apply_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_funcs: Mapping[str, BlockWindowFunction],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumns(
        {name: func.over(func.value, window) for name, func in window_funcs.items()}
    )


def _apply_windows_by_block(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_funcs: Mapping[str, BlockWindowFunction],
    hot: HotKeys,
) -> DataFrame:
    sort_key = struct(struct(*keys).alias("key"), *order)
    # Make all fields nullable to match the boundaries and avoid a cast in every comparison.
    sort_key = sort_key.cast(df.select(sort_key).schema[0].dataType.toNullable())
    hot_df = df.filter(hot.is_hot).withColumn(_POSITION, sort_key)
    boundaries = _RangeBoundaries(hot_df.select(_POSITION), hot)
    blocks_df = boundaries.with_block(
        df.withColumn(_POSITION, when(hot.is_hot, sort_key))
    )

    position = struct(*order)
    cross_block_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    carry_cols = [
        func.over(col(name), cross_block_window).alias(name)
        for name, func in window_funcs.items()
    ]
    carry_df = (
        boundaries.with_block(hot_df)
        .dropna(subset=_BLOCK)
        .groupBy(_BLOCK, *keys)
        .agg(
            *(
                func.summarize(func.value, position).alias(name)
                for name, func in window_funcs.items()
            )
        )
        .select(_BLOCK, struct(*carry_cols).alias(_CARRY))
    )
    result_cols = [
        func.combine(col(n), col(_CARRY)[n]).alias(n)
        for n, func in window_funcs.items()
    ]
    return (
        _apply_windows(blocks_df, [*keys, _BLOCK], order, window_funcs)
        # Safe to broadcast: there are at most two blocks per boundary.
        .join(broadcast(carry_df), _BLOCK, "left").select(*df.columns, *result_cols)
    )


class _RangeBoundaries:
    """Roughly ``hot.ways`` sampled (key, position) boundaries that split hot keys into blocks.

    They are stored as a literal, so block assignment is deterministic across passes and retries.
    """

    def __init__(self, places: DataFrame, hot: HotKeys):
        fraction = min(
            1.0, _SAMPLES_PER_BOUNDARY * min(hot.ways, _MAX_BOUNDARIES / 4) / hot.rows
        )
        sample_df = places.sample(fraction=fraction, seed=0).limit(
            _SAMPLES_PER_BOUNDARY * _MAX_BOUNDARIES
        )
        sorted_samples = sort_array(collect_list(_POSITION))
        boundaries = F.filter(
            sorted_samples, lambda _, index: (index + 1) % _SAMPLES_PER_BOUNDARY == 0
        )
        boundaries_json, self._count = sample_df.agg(
            to_json(boundaries, _TIMESTAMP_OPTIONS), size(boundaries)
        ).first()
        array_type = ArrayType(places.schema[_POSITION].dataType)
        self._places = sort_array(
            from_json(lit(boundaries_json), array_type, _TIMESTAMP_OPTIONS)
        )

    def with_block(self, df: DataFrame) -> DataFrame:
        """Assign ascending block ids to rows of keys split by a boundary; other rows get null."""
        sort_key = col(_POSITION)
        range_idx = col(_BLOCK)

        # Binary search for the number of boundaries at or before the row.
        df = df.withColumn(_BLOCK, lit(0))
        for step in (1 << bit for bit in reversed(range(self._count.bit_length()))):
            is_at_or_after = sort_key >= get(self._places, range_idx + (step - 1))
            df = df.withColumn(
                _BLOCK, when(is_at_or_after, range_idx + step).otherwise(range_idx)
            )

        # A range between two boundaries can hold the end of one split key and the start of another.
        matches_lower_key = sort_key["key"] == get(self._places, range_idx - 1)["key"]
        matches_upper_key = sort_key["key"] == get(self._places, range_idx)["key"]
        block_id = when(matches_lower_key, 2 * range_idx).when(
            matches_upper_key, 2 * range_idx + 1
        )
        return df.withColumn(_BLOCK, with_pushdown_barrier(block_id)).drop(_POSITION)
