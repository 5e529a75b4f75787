"""Strict date parsing and the half-open date windows used by all reports."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col, date_format, explode, lit, sequence, when

from rental_lake.clock import days_after, days_before
from rental_lake.functions.text import regexp_extract_or_null

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"


def iso_date(text: Column) -> Column:
    """Parse a date in the form ``2026-01-31``, returning null if invalid."""
    return when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def iso_utc_time(text: Column) -> Column:
    """A real time written as ``2026-01-31T08:05:00Z``, else null."""
    return regexp_extract_or_null(
        text, rf"\A({_DATE_PATTERN}T{_TIME_PATTERN})Z\z", 1
    ).try_cast("timestamp_ntz")


def year_month(date_col: Column | str) -> Column:
    return date_format(date_col, "yyyy-MM")


def since(column: str, as_of: date, days: int) -> Column:
    """Check that ``column`` is at or after the start of ``as_of - days``, with no upper bound."""
    return col(column) >= lit(days_before(as_of, days))


def in_trailing_window(column: str, as_of: date, days: int) -> Column:
    """Check that ``column`` falls within ``[as_of - days, as_of)``."""
    return since(column, as_of, days) & (col(column) < lit(as_of))


def in_forward_window(column: str, as_of: date, days: int) -> Column:
    """Check that ``column`` falls within ``[as_of, as_of + days)``."""
    return in_trailing_window(column, days_after(as_of, days), days)


def explode_date_range(first_day: date, last_day: date) -> Column:
    """Generate one row per day from ``first_day`` to ``last_day``, inclusive."""
    return explode(sequence(lit(first_day), lit(last_day)))
