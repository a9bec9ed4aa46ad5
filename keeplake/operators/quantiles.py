"""Exact quantiles per group, without collecting a group's values into a single task."""

from __future__ import annotations

from collections.abc import Mapping
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from keeplake.operators.ordered import with_window_columns, sum_before
from keeplake.operators.skew import find_hot_keys, lookup_join
from keeplake.sinks.workspace import materialize


def compute_distribution(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Compute a frequency distribution with one row per group and distinct value.

    Both columns must be non-null. ``copies`` is the number of rows with that value, ``below`` the
    number of rows in the group with a smaller value, and ``group_size`` the group's row count.
    """
    counts = materialize(
        df.groupBy(group_col, value_col).agg(count("*").alias("copies"))
    )
    hot = find_hot_keys(counts, group_col)
    ranked_df = with_window_columns(
        counts, [group_col], [value_col], {"below": sum_before("copies")}, hot
    )
    group_sizes = counts.groupBy(group_col).agg(F.sum("copies").alias("group_size"))
    return lookup_join(ranked_df, group_sizes, group_col, hot=hot)


def quantile_aggregates(value_col: str, levels: Mapping[str, Fraction]) -> list[Column]:
    """Build aggregates over ``compute_distribution`` for the value at rank ceil(level * size)."""
    cumulative_count = col("below") + col("copies")

    def quantile(level: Fraction) -> Column:
        reaches_rank = (
            cumulative_count * level.denominator >= col("group_size") * level.numerator
        )
        return F.min(when(reaches_rank, col(value_col)))

    return [quantile(level).alias(name) for name, level in levels.items()]
