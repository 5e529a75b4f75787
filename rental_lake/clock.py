"""Reporting date helpers and lookback periods.

Reports never read the wall clock. Each takes an ``as_of`` date, interpreted as 00:00 UTC on that
date, so runs are reproducible.
"""

from datetime import UTC, date, datetime, timedelta

# Reporting date for the ``queries`` entry points, and the default for ``Lake``.
DEFAULT_AS_OF = date(2026, 6, 15)

WEEK_DAYS = 7
MONTH_DAYS = 30
QUARTER_DAYS = 90
YEAR_DAYS = 365

# A listing is live if it appeared in search results within this many days.
LIVE_DAYS = 14


def utc_today() -> date:
    return datetime.now(UTC).date()


def days_before(day: date, days: int) -> date:
    return day - timedelta(days=days)


def days_after(day: date, days: int) -> date:
    return day + timedelta(days=days)
