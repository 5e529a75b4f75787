"""Arithmetic helpers that return null for undefined results, not an error or a misleading value."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, try_divide, when


def null_if_not_positive(column: str) -> Column:
    """Return the value if positive, else null. Feeds encode unknown prices as 0 or less."""
    return when(col(column) > 0, col(column))


def share(condition: Column) -> Column:
    """Return an aggregate for the fraction of rows in the group that satisfy ``condition``."""
    return try_divide(count_if(condition), count("*"))


def growth_rate(current: str, previous: str) -> Column:
    """Return the relative change from ``previous``, or null if ``previous`` is not positive."""
    return (col(current) - col(previous)) / null_if_not_positive(previous)
