"""Entry points that infer occupancy from the calendar feed in an input directory.

The first four rebuild a calendar table in a temporary warehouse and return it.
"""

from pyspark.sql import DataFrame, SparkSession

from rental_lake.lake import Lake
from rental_lake.occupancy import bookings, history, store
from rental_lake.occupancy.bitmaps import pack_bitmaps
from rental_lake.sources.warehouse import Warehouse


def current_calendars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's calendar from its latest scrape."""
    warehouse = Warehouse.temporary(spark, data_dir)
    store.merge_calendars(
        warehouse, pack_bitmaps(warehouse["calendar_scrapes"], "price", "currency")
    )
    return warehouse["calendars"].drop("fetch_id")


def daily_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily snapshots of each room's calendar, using the latest scrape of each day."""
    warehouse = Warehouse.temporary(spark, data_dir)
    store.merge_observations(
        warehouse, pack_bitmaps(warehouse["calendar_scrapes"], "price")
    )
    return warehouse["calendar_observations"].drop("fetch_id")


def occupancy_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every available-to-unavailable transition, each indicating a likely booking."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.replace("occupancy_flips", history.flips(Lake(warehouse).daily_bitmaps))
    return warehouse["occupancy_flips"]


def night_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every observed night, classified as occupied, vacant, blocked or open."""
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.replace("night_history", Lake(warehouse).night_history)
    return warehouse["night_history"].drop("first_open_on", "last_seen_on")


def calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every closing, reopening and price change for each night."""
    return history.detect_calendar_changes(
        Lake.open(spark, data_dir).priced_daily_bitmaps
    )


def inferred_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booked nights grouped into stays, with their length and lead time."""
    return bookings.infer_stays(Lake.open(spark, data_dir).night_history)


def booking_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking lead times and how often booked nights reopen, per market and month."""
    lake = Lake.open(spark, data_dir)
    return bookings.compute_booking_lead_times(
        lake.joined_night_history(lake.in_markets)
    )


def booking_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return booking curves: the share of nights already booked at lead times from 28 to 0 days."""
    lake = Lake.open(spark, data_dir)
    return bookings.compute_booking_pace(
        lake.daily_bitmaps, lake["listing_markets"], lake.as_of
    )
