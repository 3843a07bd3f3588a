"""Column expressions that run in the JVM, ignore the session time zone and return null for malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def exact_column(name: str) -> Column:
    """Return the top-level column `name`, quoted so that dots and backticks are treated literally."""
    return col("`" + name.replace("`", "``") + "`")
