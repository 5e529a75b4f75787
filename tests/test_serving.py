"""Tests for serving-layer lookups, pagination and the CLI."""

import pytest

from rental_lake.cli import main
from rental_lake.lake import Lake
from rental_lake.monitoring import quality, runs
from rental_lake.serving import listings, markets
from rental_lake.serving.listings import ListingSearch
from rental_lake.sources.warehouse import Warehouse
from tests import samples
from tests.samples import links, market, scrape, make_snapshot
from tests.support import (
    TODAY,
    at,
    get_data_dir,
    day,
    collect_dicts,
    tables,
    collect_tuples,
)


def column(df, name):
    return [row[name] for row in collect_dicts(df)]


def make_fact_row(market_id, offset, **columns):
    return {"market_id": market_id, "as_of": day(offset)} | columns


@pytest.fixture(scope="module")
def lake(spark):
    inputs = samples.inputs(
        spark,
        markets=[
            market("bay"),
            market("hill"),
            market("new"),
            market("shut", active=False),
        ],
        demand_events=[
            {"event_id": "a"},
            {"event_id": "b", "start_date": day(1), "markets": ["bay"]},
        ],
        listings=[
            {
                "room_id": 1,
                "host_id": "h",
                "last_seen": at(-3),
                "latitude": 0.0,
                "longitude": 5.0,
            },
            {
                "room_id": 2,
                "host_id": "h",
                "last_seen": at(-1),
                "beds": 2,
                "amenities_json": "WiFi",
            },
            {"room_id": 3, "host_id": "g", "last_seen": at(-1), "property_type": "Hut"},
            {"room_id": 4},
        ],
        listing_markets=links("bay", 1, 2, 3, 4),
        search_snapshots=[
            make_snapshot(1, 10.0, market_id="hill"),
            make_snapshot(1, 20.0),
            make_snapshot(2, 90.0),
        ],
        calendar_scrapes=scrape(1, at(-2), 0, "ooo") + scrape(1, at(-1), 1, "xo"),
        sync_run_log=[
            {"run_id": str(n), "logged_at": at(n), "status": "running"}
            for n in range(3)
        ],
    )
    fact_tables = tables(
        spark,
        market_kpi_daily=[
            make_fact_row("bay", -1, active_listings_live=9),
            make_fact_row("bay", 0, active_listings_live=1),
            make_fact_row("hill", -5, active_listings_live=4),
            make_fact_row("shut", 0, active_listings_live=99),
        ],
        market_scores=[
            make_fact_row("bay", -1, score=0.9),
            make_fact_row("bay", 0, score=0.1),
        ],
        kpi_by_bedrooms=[
            make_fact_row("bay", -9, bedrooms=3),
            make_fact_row("bay", -9, bedrooms=1),
            make_fact_row("bay", 0, bedrooms=1),
        ],
        kpi_by_property_type=[
            make_fact_row("bay", 0, property_type="Hut", listing_count=1),
            make_fact_row("bay", 0, property_type="Villa", listing_count=5),
        ],
        market_forward=[
            make_fact_row("bay", n, horizon_days=h) for n in (-1, 0) for h in (90, 30)
        ],
        market_seasonality=[
            make_fact_row("bay", 0, year_month=f"2026-0{month}") for month in (7, 5)
        ],
        property_sales=[
            make_fact_row(m, 0, listing_ext_id=f"in {m}") for m in ("bay", "hill")
        ],
        listing_velocity=[make_fact_row("bay", -n) for n in range(100)],
        amenity_premiums=[
            make_fact_row("bay", 0, amenity="ac"),
            make_fact_row("bay", 0, amenity="pool", adr_lift=-0.1),
        ],
    )
    return Lake(inputs | fact_tables)


def test_leaderboard_returns_latest_day_per_active_market(lake):
    ranked = collect_tuples(
        markets.leaderboard(lake), "market_rank", "market_id", "as_of", "score"
    )
    assert ranked == [
        (1, "hill", day(-5), None),
        (2, "bay", TODAY, 0.1),
        (3, "new", None, None),
    ]
    assert column(markets.leaderboard(lake, "bay"), "market_rank") == [2]


def test_stored_facts_are_served_in_order(lake):
    bedrooms_df = markets.market_bedrooms(lake, "bay")
    assert column(bedrooms_df, "as_of") == [TODAY, day(-9)]
    assert column(markets.market_velocity(lake, "bay"), "as_of") == [
        day(-n) for n in range(90)
    ]
    assert column(markets.market_amenity_premiums(lake, "bay"), "amenity") == [
        "pool",
        "ac",
    ]
    assert column(markets.market_events(lake, "bay"), "event_id") == ["b", "a"]
    assert column(runs.recent_runs(lake, limit=2), "run_id") == ["2", "1"]


def test_directory_optionally_includes_inactive_markets(lake):
    assert markets.market_directory(lake).count() == 3
    events_by_market = dict(
        collect_tuples(
            markets.market_directory(lake, active_only=False), "market_id", "event_ids"
        )
    )
    assert events_by_market == {
        "bay": ["b", "a"],
        "hill": ["a"],
        "new": ["a"],
        "shut": ["a"],
    }


def test_listing_and_host_lookups(lake):
    assert column(listings.listing_card(lake, 1), "last_search_price") == [20.0]
    assert column(listings.listing_calendar(lake, 1), "available") == [False, True]
    assert column(listings.listing_nights(lake, 1), "in_calendar") == [
        False,
        True,
        True,
    ]
    assert column(listings.host_portfolio(lake, "h"), "room_ids") == [[1, 2]]
    assert collect_tuples(listings.host_listings(lake, "h"), "room_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("lookup", "key"),
    [
        (markets.market, "nowhere"),
        (markets.leaderboard, "nowhere"),
        (markets.market_score, "nowhere"),
        (listings.listing_card, 404),
        (listings.listing_nights, 404),
        (listings.host_portfolio, "nobody"),
    ],
)
def test_unknown_key_returns_no_rows(lake, lookup, key):
    assert lookup(lake, key).isEmpty()


def test_pagination_is_stable_and_validates_bounds(lake):
    assert column(listings.market_listings(lake, "bay"), "room_id") == [2, 3, 1, 4]
    assert column(
        listings.market_listings(lake, "bay", limit=2, offset=1), "room_id"
    ) == [3, 1]
    assert collect_tuples(markets.top_hosts(lake, "bay", limit=1)) == [
        ("bay", "h", 2, 2 / 3, 1)
    ]
    for invalid_kwargs in ({"limit": 0}, {"limit": 1_001}, {"offset": -1}):
        with pytest.raises(ValueError, match="must be"):
            listings.market_listings(lake, "bay", **invalid_kwargs)
    with pytest.raises(ValueError, match="1 to 500"):
        runs.recent_runs(lake, 501)


@pytest.mark.parametrize(
    ("search", "rooms"),
    [
        (ListingSearch(property_type=" "), [1, 2, 3, 4]),
        (ListingSearch(price_max=20), [1]),
        (ListingSearch(price_min=21, min_beds=2, amenities=("wifi",)), [2]),
        (ListingSearch(property_type="Hut"), [3]),
    ],
)
def test_search_filters(lake, search, rooms):
    assert sorted(column(listings.search_listings(lake, search), "room_id")) == rooms


def test_integrity_audit_reports_duplicates_orphans_and_empty_tables(spark):
    inputs = samples.inputs(
        spark,
        markets=[market("bay")],
        listings=[{"room_id": 1}, {"room_id": 1}, {"room_id": 2}],
        listing_markets=links("bay", 1) + links("Bay", 7),
        calendar_scrapes=scrape(2, at(-1), 0, "o" * 70) * 2,
    )
    findings = {
        name: counts
        for name, *counts in collect_tuples(quality.integrity_audit(Lake(inputs)))
    }
    assert findings == dict.fromkeys(quality.AUDITED_TABLES, [0] * 5) | {
        "listings": [3, 1, 0, 1, 0],
        "listing_markets": [2, 0, 1, 0, 1],
        "calendar_scrapes": [140, 70, 0, 140, 0],
    }


def test_cli_runs_jobs_and_reports_failure_via_exit_code(spark, tmp_path, capsys):
    root = str(tmp_path / "warehouse")
    base_args = [
        "--input",
        get_data_dir("sf0.001"),
        "--warehouse",
        root,
        "--as-of",
        str(TODAY),
    ]
    assert main([*base_args, "sync", "--stage", "seed"]) == 0
    assert "market_events" in Warehouse(spark, root)

    invalid_config = tmp_path / "markets.json"
    invalid_config.write_text('{"markets": [{"id": "bay"}]}')
    assert (
        main([*base_args, "--config", str(invalid_config), "sync", "--stage", "seed"])
        == 1
    )
    assert main([*base_args, "report", "runs", "--limit", "500", "--show", "500"]) == 0
    assert "Bad rows in markets" in capsys.readouterr().out
    assert main([*base_args, "search", "--min-bedrooms", "2", "--amenity", "wifi"]) == 0
    assert "bathrooms" in capsys.readouterr().out
    assert (
        main([*base_args, "index"])
        == main([*base_args, "compact", "sync_run_log"])
        == 0
    )
    assert "sync_run_log: 4 files" in capsys.readouterr().out
    assert (
        main(
            [
                *base_args,
                "views",
                "--sql",
                "SELECT DISTINCT demand FROM v_market_events",
            ]
        )
        == 0
    )
    assert "high" in capsys.readouterr().out

    with pytest.raises(SystemExit) as exc_info:
        main([*base_args, "sync", "--stage", "scrape"])
    assert exc_info.value.code == 2
