"""Tests for multi-day history tables, using small inputs with hand-computed results."""

from rental_lake.serving import queries
from tests.samples import links, market, scrape, make_snapshot
from tests.support import at, day, tables, collect_tuples


def write_input_folder(spark, data_dir, **rows):
    for name, df in tables(spark, markets=[market("bay")], **rows).items():
        df.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_daily_premium_uses_latest_prior_snapshots(spark, tmp_path):
    data_dir = write_input_folder(
        spark,
        tmp_path,
        listings=[
            {"room_id": 1, "amenities_json": "Pool"},
            {"room_id": 2},
            {"room_id": 3},
        ],
        listing_markets=links("bay", 1, 1, 2, 3),
        search_snapshots=[
            make_snapshot(1, 300.0, at(-3)),
            make_snapshot(1, 500.0, at(-1)),
            make_snapshot(2, 100.0, at(-3)),
            # Room 3 is active only on the first day; midnight snapshots count toward the next day.
            make_snapshot(3, 200.0, at(-15, 0)),
            make_snapshot(3, 900.0, at(0, 0)),
        ],
    )
    history_df = queries.amenity_premium_history(spark, data_dir, day(-1), day(0))
    assert collect_tuples(
        history_df.where("amenity IN ('pool', 'wifi')").drop("market_id")
    ) == [
        (day(-1), "pool", 5, 1, 300.0, 150.0, 1.0),
        (day(-1), "wifi", 8, 0, None, 200.0, None),
        (day(0), "pool", 1, 1, 500.0, 100.0, 4.0),
        (day(0), "wifi", 4, 0, None, 300.0, None),
    ]


def test_seasonality_retains_last_metrics_for_months_no_longer_in_calendars(
    spark, tmp_path
):
    # The first scrape covers 30 May to 2 June; the second covers only June nights.
    data_dir = write_input_folder(
        spark,
        tmp_path,
        listing_markets=links("bay", 1),
        calendar_scrapes=scrape(1, at(-20), -16, "xoxx")
        + scrape(1, at(-5), 0, "xooo", 80.0),
        search_snapshots=[
            make_snapshot(1, 100.0, at(-30)),
            make_snapshot(1, 900.0, at(-5)),
        ],
    )
    assert collect_tuples(
        queries.stored_seasonality(spark, data_dir, day(-9), day(0))
    ) == [
        ("bay", "2026-05", 1, day(-5), 0.5, 100.0, 2),
        ("bay", "2026-06", 2, day(0), 0.25, 80.0, 4),
    ]


def test_daily_forward_demand_uses_latest_prior_calendar(spark, tmp_path):
    calendars = scrape(1, at(-40), -2, "o" * 50) + scrape(
        1, at(-9), -2, "xxo" + " " * 27 + "o"
    )
    calendars += scrape(1, at(-1), 0, "x") + scrape(1, at(0, 0), 0, "oooo")
    data_dir = write_input_folder(
        spark,
        tmp_path,
        listings=[{"room_id": 1, "first_seen": at(-8)}],
        listing_markets=links("bay", 1, 1),
        calendar_scrapes=calendars,
        search_snapshots=[make_snapshot(1, 100.0, at(-16))],
    )
    assert collect_tuples(
        queries.supply_demand_history(spark, data_dir, day(-2), day(0))
    ) == [
        ("bay", day(-2), 3, 3, 2 / 3, 1 / 3, 4, 0.5, 0.5, 1, 1, 1),
        ("bay", day(-1), 2, 3, 1 / 3, 2 / 3, 3, 1 / 3, 2 / 3, 1, 1, 0),
        ("bay", day(0), 1, 1, 1.0, 0.0, 1, 1.0, 0.0, 0, 1, 0),
    ]
