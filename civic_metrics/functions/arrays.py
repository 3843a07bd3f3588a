"""Expressions for array columns. Null arrays are treated as empty."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array_compact, array_size, lit, try_divide

from civic_metrics.functions import ColumnOrName
from civic_metrics.functions.numbers import or_zero


def element_count(values: ColumnOrName) -> Column:
    """Return the array size, including null elements."""
    return or_zero(array_size(values))


def has_elements(values: ColumnOrName) -> Column:
    """Check whether an array is non-empty. Never returns null."""
    return element_count(values) > 0


def array_sum(values: ColumnOrName, element_type: str = "long") -> Column:
    """Return the sum of an array's non-null elements, or 0 if there are none."""
    initial_value = lit(0).cast(element_type)
    return or_zero(aggregate(values, initial_value, lambda acc, x: acc + or_zero(x)))


def array_mean(values: ColumnOrName) -> Column:
    """Return the mean of an array's non-null elements, or 0 if there are none."""
    return or_zero(
        try_divide(array_sum(values, "double"), array_size(array_compact(values)))
    )
