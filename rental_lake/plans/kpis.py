"""The metrics stage, and the jobs that write KPI tables for a date range."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from rental_lake.clock import days_after
from rental_lake.lake import Lake
from rental_lake.metrics import (
    amenities,
    backfill,
    demand,
    headline,
    revenue,
    segments,
    supply,
)
from rental_lake.operators.merge import upsert_newest, upsert_replace
from rental_lake.plans.details import refresh_host_counts
from rental_lake.plans.stages import StageResult, run_stage
from rental_lake.session import run_concurrently
from rental_lake.sources.counting import RowCounter
from rental_lake.sources.warehouse import Warehouse

_DAILY_REPORTS = {
    "kpi_by_bedrooms": segments.kpi_by_bedrooms,
    "kpi_by_property_type": segments.kpi_by_property_type,
    "market_forward": demand.market_forward,
    "listing_velocity": supply.listing_velocity,
    "amenity_premiums": amenities.amenity_premiums,
}

# The daily tables that can be backfilled.
HISTORY_BUILDERS = {
    "market_forward": backfill.forward_history,
    "listing_velocity": backfill.velocity_history,
    "amenity_premiums": amenities.premium_history,
}


def compute_metrics(warehouse: Warehouse, as_of: date) -> StageResult:
    """Write every KPI table for one day. Rerunning a day overwrites only that day's rows."""

    def run_job() -> int:
        lake = Lake(warehouse, as_of).with_feed_resolved()

        def write_daily(table: str) -> None:
            warehouse.replace(table, _DAILY_REPORTS[table](lake), [as_of])

        def write_seasonality() -> None:
            seasonality = lake.dated(demand.market_seasonality(lake))
            warehouse.merge("market_seasonality", seasonality, upsert_replace)

        market_count, *_ = run_concurrently(
            warehouse.spark,
            lambda: write_headline_kpis(warehouse, lake),
            lambda: refresh_host_counts(warehouse),
            write_seasonality,
            *(partial(write_daily, table) for table in _DAILY_REPORTS),
        )
        return market_count

    return run_stage(warehouse, "metrics", run_job)


def write_headline_kpis(warehouse: Warehouse, lake: Lake) -> int:
    """Write the day's headline KPIs and derived scores, and return the number of markets."""
    partitions, counter = [lake.as_of], RowCounter()
    with warehouse.atomic():
        warehouse.replace(
            "market_kpi_daily", headline.market_kpi_daily(lake), partitions, counter
        )
        scores = revenue.market_scores(
            lake, warehouse.read("market_kpi_daily", partitions)
        )
        warehouse.replace("market_scores", scores, partitions)
    return counter.rows


def write_kpi_backfill(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Backfill the daily KPIs for a date range using point-in-time data."""
    df = backfill.market_kpi_backfill(Lake(warehouse, last_day), first_day, last_day)
    _overwrite_date_range(warehouse, "market_kpi_backfill", df, first_day, last_day)


def write_segment_facts(warehouse: Warehouse, first_day: date, last_day: date) -> None:
    """Write the supply and rate of every market segment for a date range."""
    df = segments.daily_segment_facts(Lake(warehouse, last_day), first_day, last_day)
    _overwrite_date_range(warehouse, "segment_facts", df, first_day, last_day)


def write_history(
    warehouse: Warehouse, table: str, first_day: date, last_day: date
) -> None:
    """Backfill a table from ``HISTORY_BUILDERS`` for a date range using point-in-time data."""
    df = HISTORY_BUILDERS[table](
        Lake(warehouse, last_day).with_distinct_links(), first_day, last_day
    )
    _overwrite_date_range(warehouse, table, df, first_day, last_day)


def write_seasonality_history(
    warehouse: Warehouse, first_day: date, last_day: date
) -> None:
    """Backfill seasonality in one pass, with the same result as running each day in the range."""
    lake = Lake(warehouse, last_day).with_distinct_links()
    seasonality = backfill.seasonality_history(lake, first_day, last_day)
    warehouse.merge("market_seasonality", seasonality, upsert_newest, version="as_of")


def _overwrite_date_range(
    warehouse: Warehouse, table: str, df: DataFrame, first_day: date, last_day: date
) -> None:
    partitions = [
        days_after(first_day, n) for n in range((last_day - first_day).days + 1)
    ]
    warehouse.replace(table, df, partitions)
