"""Tests for batch job outputs, reruns, failure handling and recovery."""

import json

import pytest
from rental_lake.monitoring.runs import sync_runs
from rental_lake.operators.merge import upsert_replace
from rental_lake.plans import intake, kpis, queries
from rental_lake.plans.stages import run_per_market
from rental_lake.sources.warehouse import Warehouse
from tests import samples
from tests.samples import (
    make_calendar_fetch,
    links,
    market,
    make_search_fetch,
)
from tests.support import (
    at,
    connect_duckdb,
    day,
    table,
    collect_tuples,
)


def collect_runs(warehouse):
    runs_df = sync_runs(warehouse.read_written("sync_run_log"))
    return collect_tuples(runs_df, "stage", "market_id", "status", "rows_written")


def test_large_row_count_is_logged_without_overflow(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    run_per_market(warehouse, "link", ["bay"], lambda _: {"bay": 3_000_000_000})
    assert collect_runs(warehouse) == [("link", "bay", "ok", 3_000_000_000)]


def test_market_failure_does_not_block_other_markets(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)

    def process_markets(market_ids):
        link_rows = [link for market_id in market_ids for link in links(market_id, 1)]
        warehouse.append("listing_markets", table(spark, "listing_markets", link_rows))
        if "b" in market_ids:
            raise RuntimeError("no luck")
        return dict.fromkeys(market_ids, 1)

    outcomes = run_per_market(warehouse, "link", ["a", "b", "c"], process_markets)
    assert [outcome.market_id for outcome in outcomes if outcome.error] == ["b"]
    assert collect_tuples(warehouse["listing_markets"]) == [(1, "a"), (1, "c")]
    assert collect_runs(warehouse) == [
        ("link", "a", "ok", 1),
        ("link", "b", "error", 0),
        ("link", "c", "ok", 1),
    ]
    assert ("no luck",) in collect_tuples(warehouse["sync_run_log"], "error")


def test_systemic_failure_is_not_retried_per_market(spark, tmp_path):
    attempts = []

    def process_markets(market_ids):
        attempts.append(list(market_ids))
        raise OSError("storage is down")

    outcomes = run_per_market(
        Warehouse(spark, tmp_path), "link", ["a", "b", "c"], process_markets
    )
    assert [str(outcome.error) for outcome in outcomes] == ["storage is down"] * 3
    assert attempts == [["a", "b", "c"], []]


def test_intake_deduplicates_fetches_and_quarantines_invalid_bodies(spark, tmp_path):
    # The JSON body is intentionally truncated.
    fetches = [make_search_fetch(1, []), samples.fetch(2, "search", '{"data":')] * 2
    for batch, expected_count in (
        (fetches, 2),
        ([*fetches, make_calendar_fetch(3, 1, [])], 1),
    ):
        warehouse = samples.create_warehouse(spark, tmp_path, raw_fetches=batch)
        assert intake.quarantine_fetches(warehouse).rows_written == expected_count
    usable_fetches = collect_tuples(warehouse["usable_fetches"], "fetch_id", "kind")
    assert usable_fetches == [(1, "search"), (3, "calendar")]
    assert collect_tuples(warehouse["quarantined_fetches"], "verdict", "body") == [
        ("bad_json", '{"data":')
    ]


def test_late_arriving_feed_record_does_not_overwrite_correction(spark, tmp_path):
    rent = {"feed": "rent", "market_id": "bay", "bedrooms": 2, "as_of": day(0)}
    for record_id, amount in ((8, 950.0), (7, 9_500.0)):
        records = [rent | {"record_id": record_id, "amount": amount}, {"record_id": 1}]
        warehouse = samples.create_warehouse(spark, tmp_path, property_feeds=records)
        intake.load_property_feeds(warehouse)
    assert collect_tuples(warehouse["property_rents"], "record_id", "amount") == [
        (8, 950.0)
    ]
    assert collect_tuples(warehouse["quarantined_property_records"], "reason") == [
        ("unknown_feed",)
    ]


def test_partial_segment_facts_rebuild_preserves_other_dates(spark, tmp_path):
    for price, start_date in ((100.0, day(-2)), (200.0, day(0))):
        snapshots = [samples.make_snapshot(1, price, at(-5))]
        input_rows = {"markets": [market("bay")], "listings": [{"room_id": 1}]}
        warehouse = samples.create_warehouse(
            spark, tmp_path, search_snapshots=snapshots, **input_rows
        )
        kpis.write_segment_facts(warehouse, start_date, day(0))
    facts = collect_tuples(warehouse["segment_facts"], "as_of", "adr")
    assert facts == [(day(-2), 100.0), (day(-1), 100.0), (day(0), 200.0)]
