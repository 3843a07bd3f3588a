"""Expressions for numeric parsing, aggregation and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_number,
    greatest,
    least,
    lit,
    percentile,
    replace,
    rint,
    try_divide,
    when,
)

from civic_metrics.functions import ColumnOrName, as_column


def whole_number(text: ColumnOrName) -> Column:
    """Parse 1 to 18 ASCII digits as a long. Unlike a plain cast, returns null for signs, spaces and decimals."""
    text = as_column(text)
    return when(text.rlike(r"^\d{1,18}\z"), text).cast("long")


def whole_number_or_zero(text: ColumnOrName) -> Column:
    """Parse like `whole_number`, returning 0 for null or malformed input."""
    return or_zero(whole_number(text))


def decimal_number(text: ColumnOrName) -> Column:
    """Parse a plain, optionally signed decimal as a double. The decimal separator must be a point, not a comma."""
    text = as_column(text)
    return when(text.rlike(r"^[+-]?(\d++(\.\d*+)?|\.\d++)\z"), text).cast("double")


def is_positive(value: ColumnOrName) -> Column:
    """Check whether a double is finite and positive. Spark orders NaN above infinity, so NaN is excluded too."""
    value = as_column(value)
    return (value > 0) & (value < float("inf"))


def or_zero(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def clamp(value: ColumnOrName, lower_bound: float, upper_bound: float) -> Column:
    """Clamp `value` to the given bounds. Null maps to the lower bound."""
    return least(greatest(value, lit(lower_bound)), lit(upper_bound))


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Aggregate function: sum `value` over the rows matching `where`, returning 0 if there are none."""
    return or_zero(F.sum(value if where is None else when(where, as_column(value))))


def percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute an unrounded, uncapped percentage. Returns null if `denominator` is 0."""
    return try_divide(as_column(numerator) * 100.0, denominator)


def rounded_percentage(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Compute a percentage to two decimal places with NumPy rounding: scale, round half to even, scale back.

    Published metrics depend on the rounding method: 2.675 gives 2.68 here and 2.67 in `exactly_rounded_percentage`.
    Spark's built-in `round` and `bround` match neither method.
    """
    return rint(try_divide(numerator, denominator) * 100 * 100) / 100


def exactly_rounded_percentage(
    numerator: ColumnOrName, denominator: ColumnOrName
) -> Column:
    """Compute a percentage to two decimal places with Python rounding: half to even on the double's exact value."""
    formatted = format_number(try_divide(numerator, denominator) * 100, 2)
    return replace(formatted, lit(",")).cast("double")


def growth_percent(current: ColumnOrName, base: ColumnOrName) -> Column:
    """Compute growth over `base` as an integer percentage, truncated toward zero. Returns null if `base` is 0."""
    return (
        try_divide(as_column(current).cast("double") - as_column(base), base) * 100
    ).cast("long")


def median_of_counts(value: ColumnOrName, frequency: ColumnOrName) -> Column:
    """Aggregate function: compute the exact median of a histogram, so a group needs only one row per distinct value."""
    return percentile(value, 0.5, as_column(frequency))
