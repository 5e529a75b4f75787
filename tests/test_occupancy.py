"""Tests for inferring bookings from scrapes in full and incremental loads."""

import random

from rental_lake.lake import Lake
from rental_lake.occupancy import bookings, history, store
from rental_lake.occupancy.bitmaps import pack_bitmaps
from rental_lake.plans.calendar_history import load_calendar_days
from rental_lake.sources.warehouse import Warehouse
from tests import samples
from tests.samples import scrape
from tests.support import TODAY, at, day, table, tables, collect_tuples

HISTORY_COLUMNS = ("room_id", "night", *history.NIGHT_FACT_COLUMNS)
FLIP_COLUMNS = ("room_id", "night", "detected_on")
CALENDAR_COLUMNS = ("room_id", "night", "available", "price")


def make_lake(spark, rows):
    return Lake(tables(spark, calendar_scrapes=rows))


def load(warehouse, rows, today=TODAY):
    bitmaps_df = pack_bitmaps(
        table(warehouse.spark, "calendar_scrapes", rows), "price", "currency"
    )
    store.load_scrapes(warehouse, bitmaps_df, today)


def test_night_history_covers_every_status(spark):
    rows = scrape(1, at(-6), -3, "ooxoxo") + scrape(1, at(-5), -3, "xoxoxx")
    rows += scrape(1, at(-4), 2, "o")
    assert collect_tuples(make_lake(spark, rows).night_history, *HISTORY_COLUMNS) == [
        (1, day(-3), "occupied_inferred", day(-5), False, 2),
        (1, day(-2), "vacant", None, True, 2),
        (1, day(-1), "always_blocked", None, False, 2),
        (1, day(0), "open_future", None, True, 2),
        (1, day(1), "blocked_future", None, False, 2),
        (1, day(2), "occupied_inferred", day(-5), True, 3),
    ]


def test_history_flips_and_calendars_match_brute_force(spark):
    rows = samples.generate_random_scrapes(seed=1) + scrape(
        9, at(-30_000), -30_000, "ox" * 40
    )
    lake = make_lake(spark, rows)
    assert collect_tuples(
        lake.night_history, *HISTORY_COLUMNS
    ) == samples.expected_history(rows)
    assert collect_tuples(
        history.flips(lake.daily_bitmaps), *FLIP_COLUMNS
    ) == samples.expected_flips(rows)
    assert collect_tuples(
        lake.calendars, *CALENDAR_COLUMNS
    ) == samples.expected_calendars(rows)


def test_stays_split_on_gap_or_booking_date_change(spark):
    rows = scrape(1, at(-9), 0, "oooooo") + scrape(1, at(-8), 0, "xxoxoo")
    rows += scrape(1, at(-7), 0, "oxoxxx")
    assert collect_tuples(
        bookings.infer_stays(make_lake(spark, rows).night_history)
    ) == [
        (1, day(0), day(2), 2, day(-8), 8, 1),
        (1, day(3), day(4), 1, day(-8), 11, 0),
        (1, day(4), day(6), 2, day(-7), 11, 0),
    ]


def test_stored_tables_are_independent_of_batching(spark, tmp_path):
    rows = samples.generate_random_scrapes(seed=2)
    random.Random(2).shuffle(rows)
    warehouse = Warehouse(spark, tmp_path)
    morning_rows = [row for row in rows if row["scraped_at"].hour < 10]
    for batch in (morning_rows[::2], rows[: len(rows) // 2], rows[len(rows) // 3 :]):
        load(warehouse, batch)
    assert collect_tuples(
        warehouse["night_history"], *HISTORY_COLUMNS
    ) == samples.expected_history(rows)
    assert collect_tuples(
        warehouse["occupancy_flips"], *FLIP_COLUMNS
    ) == samples.expected_flips(rows)
    assert collect_tuples(
        warehouse["calendars"], *CALENDAR_COLUMNS
    ) == samples.expected_calendars(rows)
    expected = sorted(
        (*key, *obs)
        for key, timeline in samples.group_observations_by_night(rows).items()
        for obs in timeline
    )
    stored = collect_tuples(
        warehouse["calendar_observations"], "room_id", "night", "as_of", "available"
    )
    assert stored == expected


def test_shorter_scrape_retracts_nights_and_untouched_statuses_are_refreshed(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path)
    first = scrape(1, at(-9), 0, "o" * 200) + scrape(1, at(-8, 6), 0, "x" * 200)
    first += scrape(2, at(-500), -400, "ox")
    second = scrape(1, at(-8, 18), 0, "xoo")
    load(warehouse, first, today=day(-450))
    load(warehouse, second)
    assert collect_tuples(
        warehouse["night_history"], *HISTORY_COLUMNS
    ) == samples.expected_history(first + second)
    assert collect_tuples(warehouse["occupancy_flips"], *FLIP_COLUMNS) == [
        (1, day(0), day(-8))
    ]
    assert warehouse["calendars"].where("room_id = 1").count() == 3


def test_daily_load_preserves_flips_and_resumes(spark, tmp_path):
    rows = [
        *scrape(1, at(-3), 0, "oo" + " " * 100 + "o"),
        *scrape(1, at(-2, 6), 0, "xo" + " " * 100 + "x"),
        *scrape(1, at(-2, 18), 0, "o"),
        *scrape(1, at(-1), 0, "xxx"),
    ]
    warehouse = samples.create_warehouse(spark, tmp_path, calendar_scrapes=rows)
    assert load_calendar_days(warehouse, TODAY, last_day=day(-2)).rows_written == 4
    assert collect_tuples(warehouse["calendar_load_counts"]) == [
        (day(-3), 3, 0, 3),
        (day(-2), 1, 2, 3),
    ]
    load_calendar_days(warehouse, TODAY)
    load_calendar_days(warehouse, TODAY, day(-2), day(-2))
    assert collect_tuples(warehouse["calendar_load_counts"])[1:] == [
        (day(-2), 1, 2, 3),
        (day(-1), 3, 2, 4),
    ]
    assert collect_tuples(
        warehouse["night_history"], "night", "status", "became_unavailable_on"
    ) == [
        (day(0), "occupied_inferred", day(-2)),
        (day(1), "occupied_inferred", day(-1)),
        (day(2), "blocked_future", None),
        (day(102), "occupied_inferred", day(-2)),
    ]
