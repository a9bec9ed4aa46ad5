"""Job metrics and row previews, written to the ``keeplake`` logger at INFO level."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, lit

logger = logging.getLogger("keeplake")


def report(label: str, **figures: object) -> None:
    """Log named metrics on one line and expose them to handlers as ``record.figures``."""
    logger.info("%s: %s", label, _format_log_line(figures), extra={"figures": figures})


def log_preview(label: str, df: DataFrame, limit: int) -> None:
    """Log up to ``limit`` rows without truncating values."""
    # Spark supports a wider date range than Python, so collect dates and timestamps as strings.
    string_casts = {
        name: df[f"`{name}`"].cast("string")
        for name, dtype in df.dtypes
        if _has_temporal_type(dtype)
    }
    for row in (df.withColumns(string_casts) if string_casts else df).take(limit):
        logger.info("%s: %s", label, _format_log_line(row.asDict()), extra={"row": row})


def report_counts(
    label: str, whole: DataFrame | None = None, /, **parts: DataFrame | Column
) -> dict[str, int]:
    """Log and return the row count for each entry in ``parts``, using a single query.

    Pass either DataFrames, or filter conditions on ``whole``, which is then scanned only once.
    """
    if whole is None:
        tagged_dfs = (df.select(lit(name).alias("frame")) for name, df in parts.items())
        whole = reduce(DataFrame.union, tagged_dfs)
        parts = {name: col("frame") == name for name in parts}
    counts_df = whole.agg(
        *(count_if(condition).alias(name) for name, condition in parts.items())
    )
    counts = counts_df.first().asDict()
    report(label, **counts)
    return counts


def _has_temporal_type(type_name: str) -> bool:
    return "timestamp" in type_name or "date" in type_name


def _format_log_line(values: Mapping[str, object]) -> str:
    """Format ``name=value`` pairs, escaping strings so newlines cannot split the log line."""
    return " ".join(
        f"{name}={value!r}" if isinstance(value, str) else f"{name}={value}"
        for name, value in values.items()
    )
