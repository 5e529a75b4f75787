"""Test reports on one small market against hand-computed values.

Rooms 1 and 2 are two-bedroom huts priced at 100 and 300. Each offered four nights in early June.
Room 1 had two nights booked, with lead times of 9 and 10 days, and room 2 had none.
"""

import pytest

from rental_lake.ingest import reviews
from rental_lake.lake import Lake
from rental_lake.metrics import demand, investment
from rental_lake.monitoring.quality import scrape_coverage
from rental_lake.occupancy import bookings, history
from tests import samples
from tests.samples import scrape, make_snapshot
from tests.support import TODAY, at, day, table, collect_tuples


@pytest.fixture(scope="module")
def lake(spark):
    base_listing = {"bedrooms": 2, "property_type": "Hut", "last_seen": at(-1)}
    base_record = {"market_id": "bay", "bedrooms": 2, "as_of": day(-1)}
    inputs = samples.inputs(
        spark,
        markets=[samples.market("bay")],
        demand_events=[
            {"event_id": "fair", "start_date": day(-9), "end_date": day(-8)}
        ],
        listings=[base_listing | {"room_id": 1}, base_listing | {"room_id": 2}],
        listing_markets=samples.links("bay", 1, 2),
        search_snapshots=[
            make_snapshot(1, 100.0),
            make_snapshot(1, 100.0, at(-20)),
            make_snapshot(2, 300.0),
        ]
        + [make_snapshot(2, 300.0, at(-2)), make_snapshot(3, None, at(-20))],
        calendar_scrapes=scrape(1, at(-25), -10, "oooo", 80.0)
        + scrape(1, at(-19), -10, "xxoo", 100.0)
        + scrape(2, at(-19), -10, "oooo"),
        comp_set_members=[{"comp_set_id": "set", "room_id": room} for room in (1, 2)],
        property_feeds=[
            base_record | {"record_id": 1, "feed": "price_comp", "amount": 365_000.0},
            base_record | {"record_id": 2, "feed": "rent", "amount": 1_000.0},
            base_record
            | {"record_id": 3, "feed": "sale", "amount": 9.0, "listing_ext_id": "a"},
            base_record
            | {"record_id": 4, "feed": "sale", "bedrooms": 3, "listing_ext_id": "b"},
        ],
    )
    return Lake(inputs)


def test_investment_metrics(lake):
    yields = collect_tuples(
        investment.compute_two_bedroom_investment(lake), "gross_yield", "rent_gap_mo"
    )
    assert yields == [(0.05, 500)]
    sales = collect_tuples(
        investment.get_properties_for_sale(lake),
        "listing_ext_id",
        "est_revenue_year_2bd",
    )
    assert sales == [("a", 18_250), ("b", None)]


def test_seasonality_and_event_demand_lift(lake):
    assert collect_tuples(demand.market_seasonality(lake)) == [
        ("bay", "2026-06", 0.25, 200, 8)
    ]
    assert collect_tuples(demand.event_demand_lift(lake)) == [
        ("fair", "bay", None, 4, 2, 0.25, 0.5, 0.5)
    ]


def test_booking_lead_times_pace_and_calendar_changes(lake):
    links = lake["listing_markets"]
    lead_times = bookings.compute_booking_lead_times(lake.night_history, links)
    assert collect_tuples(lead_times) == [
        ("bay", "2026-06", 2, 9.5, 9.5, pytest.approx(9.9), 0)
    ]
    pace = bookings.compute_booking_pace(
        lake.daily_bitmaps, links, TODAY, leads=(7, 10, 14, 21)
    )
    counts = collect_tuples(pace, "lead_days", "known_nights", "blocked_nights")
    assert counts == [(7, 8, 2), (10, 7, 1), (14, 4, 0)]
    changes = collect_tuples(
        history.detect_calendar_changes(lake.priced_daily_bitmaps),
        "night",
        "change_type",
    )
    assert changes == [
        (day(n), "closed" if n < -8 else "repriced") for n in range(-10, -6)
    ]


def test_scrape_coverage_deduplicates_and_treats_24h_delay_as_on_time(spark):
    duplicates = scrape(1, at(-2, 6), 0, "oox", 90.0) * 2
    on_time = [
        row | {"received_at": at(-1, 18)} for row in scrape(1, at(-2, 18), 0, "oo", 0.0)
    ]
    late = [row | {"received_at": at(-1, 13)} for row in scrape(2, at(-2), 0, "o" * 70)]
    other_market = [
        row | {"market_id": "hill"} for row in scrape(2, at(-1), 0, "x", 50.0)
    ]
    inputs = samples.inputs(
        spark, calendar_scrapes=duplicates + on_time + late + other_market
    )
    assert collect_tuples(scrape_coverage(Lake(inputs))) == [
        ("bay", day(-2), 78, 75, 2, 3, 70, 72),
        ("hill", day(-1), 1, 1, 1, 1, 0, 0),
    ]


def test_refetched_review_is_deduplicated_keeping_latest_rating(spark):
    def make_reviews_fetch(fetch_id, **ratings):
        review_items = [
            {"id": review_id, "rating": rating} for review_id, rating in ratings.items()
        ]
        body = samples.nest_value(
            "data.presentation.stayProductDetailPage.reviews.reviews", review_items
        )
        return samples.fetch(fetch_id, "reviews", body, room_id=1)

    fetches = table(
        spark,
        "raw_fetches",
        [make_reviews_fetch(1, a=1, b=4), make_reviews_fetch(2, a=5, c=None)],
    )
    summary = reviews.build_review_summaries(reviews.parse_reviews(fetches))
    assert collect_tuples(summary, "review_count", "rating_value") == [(3, 4.5)]
