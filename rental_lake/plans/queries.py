"""Entry points that run a job on an input directory and return the table it wrote.

Each uses a temporary warehouse under ``spark.checkpoint.dir``, so the input is never modified.
To persist the results, run the same job on your own ``Warehouse`` or from the command line.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rental_lake.clock import DEFAULT_AS_OF, QUARTER_DAYS, days_before
from rental_lake.ingest import search
from rental_lake.ingest.property_feeds import FEED_TABLES
from rental_lake.lake import CALENDAR_COLUMNS, Lake
from rental_lake.plans import calendar_history, intake, kpis
from rental_lake.plans.stages import raise_on_failure
from rental_lake.sources.scratch import materialize
from rental_lake.sources.tables import SIZE_COLUMNS
from rental_lake.sources.warehouse import Warehouse

QUICK_REFRESH_LISTINGS = 25


def append_search_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append new search results and return the full snapshot history with an ``is_new`` flag."""
    warehouse = Warehouse.temporary(spark, data_dir)
    snapshots = materialize(search.sightings(_parse_search_cards(warehouse)))
    existing = warehouse["search_snapshots"].withColumn("is_new", lit(False))
    warehouse.append_missing("search_snapshots", snapshots)
    appended = warehouse.read_written("search_snapshots")
    return existing.unionByName(appended.withColumn("is_new", lit(True)))


def skipped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses and items that the loads skip, by fetch and reason."""
    warehouse = Warehouse.temporary(spark, data_dir)
    intake.report_all_skipped(warehouse)
    return warehouse["skipped_responses"]


def daily_calendar_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Load the calendar feed, and return daily counts of observations, changes and known nights."""
    warehouse = Warehouse.temporary(spark, data_dir)
    calendar_history.load_calendar_days(warehouse, DEFAULT_AS_OF, first_day, last_day)
    return warehouse["calendar_load_counts"]


def market_kpi_daily(
    spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Write all KPI tables for the day, and return its headline KPIs."""
    warehouse = Warehouse.temporary(spark, data_dir)
    kpis.compute_metrics(warehouse, as_of)
    return warehouse["market_kpi_daily"]


def market_kpi_backfill(
    spark: SparkSession,
    data_dir: str,
    last_day: date = DEFAULT_AS_OF,
    days: int = QUARTER_DAYS,
) -> DataFrame:
    """Backfill and return the daily market KPIs for the ``days`` days ending on ``last_day``."""
    warehouse = Warehouse.temporary(spark, data_dir)
    kpis.write_kpi_backfill(warehouse, days_before(last_day, days - 1), last_day)
    return warehouse["market_kpi_backfill"]


def fetch_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify all raw responses as usable or quarantined, and return each validation result."""
    warehouse = Warehouse.temporary(spark, data_dir)
    intake.quarantine_fetches(warehouse)
    usable = warehouse["usable_fetches"].withColumn("verdict", lit("ok"))
    validated = usable.unionByName(warehouse["quarantined_fetches"])
    return validated.select("fetch_id", "kind", "market_id", "deliveries", "verdict")


def load_review_guests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all review responses, and return the guest table."""
    warehouse = Warehouse.temporary(spark, data_dir)
    intake.load_reviews(warehouse)
    return warehouse["review_guests"]


def load_property_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the external feeds, and return the union of stored sales, property prices and rents."""
    warehouse = Warehouse.temporary(spark, data_dir)
    intake.load_property_feeds(warehouse)
    return reduce(DataFrame.union, (warehouse[table] for table in FEED_TABLES.values()))


def _parse_search_cards(warehouse: Warehouse) -> DataFrame:
    return search.extract_result_cards(search.parse_search(warehouse["raw_fetches"]))


def _flag_new_rows(
    df: DataFrame, existing: DataFrame, keys: Sequence[str] = ("room_id",)
) -> DataFrame:
    flags = existing.select(*keys, lit(False).alias("is_new"))
    return df.join(flags, list(keys), "left").fillna({"is_new": True})
