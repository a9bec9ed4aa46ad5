"""Column helpers with explicit handling of nulls, ties and numeric edge cases."""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    explode,
    inline,
    lit,
    struct,
    transform,
    when,
)

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return transform(array(value), func)[0]


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap the value in a generator to block predicate pushdown.

    Catalyst would otherwise inline an expensive expression, such as JSON parsing, in every filter.
    """
    return explode(array(value))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def null_as_false(condition: ColumnOrName) -> Column:
    """Coalesce a null condition to false."""
    return coalesce(condition, lit(False))


def as_indicator(condition: ColumnOrName) -> Column:
    """Return 1 if the condition is true, otherwise 0."""
    return null_as_false(condition).cast("int")


def null_as_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def floor_div(dividend: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down for negative dividends too."""
    truncated = call_function("div", dividend, lit(divisor))
    return truncated - (dividend % divisor < 0).cast("long")


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above infinity."""
    return F.abs(value) < float("inf")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the label of the first true condition, or null if none match."""
    return coalesce(
        *(when(condition, label) for label, condition in conditions.items())
    )


def all_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none."""
    return concat_ws(
        ",", *(when(condition, label) for label, condition in conditions.items())
    )


def differing_fields(
    left: ColumnOrName, right: ColumnOrName, names: Iterable[str]
) -> Column:
    """Return the names of fields that differ between two structs, using null-safe equality."""
    return all_matching_labels(
        {name: ~column(left)[name].eqNullSafe(column(right)[name]) for name in names}
    )


def explode_records(*records: Mapping[str, object]) -> Column:
    """Explode each input row into one row per record. Values may be columns or literals."""
    structs = [
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
