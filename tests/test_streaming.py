"""Streaming results match batch results regardless of arrival order, restarts and failures."""

import random
from functools import partial
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rental_lake.occupancy.history import NIGHT_FACT_COLUMNS
from rental_lake.operators.merge import update_matched
from rental_lake.sources.dataset import Dataset, read_table
from rental_lake.sources.warehouse import Warehouse
from rental_lake.sql_definitions import build_sql_statement
from rental_lake.streaming import calendars, search
from rental_lake.streaming.files import read_stream, start_stream
from rental_lake.streaming.timelines import stream_flip_changes
from tests import samples
from tests.samples import scrape, make_search_fetch, make_stay_result
from tests.support import (
    TODAY,
    assert_same_rows,
    at,
    get_data_dir,
    day,
    collect_dicts,
    run_sql,
    table,
    collect_tuples,
)
from tests.test_occupancy import FLIP_COLUMNS, HISTORY_COLUMNS, load


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that writes rows to the landing directory and reruns the stream."""
    landing = tmp_path / "landing"
    landing.mkdir()

    def write_and_process(start_query, table_name, rows, inputs=None):
        pq.write_table(
            table(spark, table_name, rows).toArrow(), landing / f"{uuid4().hex}.parquet"
        )
        warehouse = Warehouse(spark, tmp_path / "warehouse", inputs)
        start_query(
            read_stream(spark, table_name, str(landing)), warehouse
        ).awaitTermination()
        return warehouse

    return write_and_process


def split_with_overlap(rows):
    shuffled = random.Random(1).sample(rows, len(rows))
    return shuffled[: len(rows) // 2], shuffled[len(rows) // 3 :]


def test_late_scrapes_add_update_and_retract_flip(deliver):
    def ingest_and_get_flip_dates(rows):
        warehouse = deliver(calendars.maintain_flips, "calendar_scrapes", rows)
        return [
            detected_on
            for (detected_on,) in collect_tuples(
                warehouse["occupancy_flips"], "detected_on"
            )
        ]

    assert ingest_and_get_flip_dates([]) == []
    assert ingest_and_get_flip_dates(scrape(1, at(-2), 0, "x")) == []
    assert ingest_and_get_flip_dates(scrape(1, at(-6, 8), 0, "o")) == [day(-2)]
    assert ingest_and_get_flip_dates(scrape(1, at(-4), 0, "x")) == [day(-4)]
    assert ingest_and_get_flip_dates([]) == [day(-4)]
    assert ingest_and_get_flip_dates(scrape(1, at(-6, 20), 200, "o")) == []


def test_stateful_stream_emits_added_and_withdrawn_flips(deliver):
    emitted_changes = []

    def start_alerts(scrapes, warehouse):
        def collect_changes(batch):
            emitted_changes.append(collect_tuples(batch, "change", "detected_on"))

        return start_stream(
            "alerts", stream_flip_changes(scrapes), warehouse, collect_changes
        )

    first = scrape(1, at(-6), 0, "o") + scrape(1, at(-2), 0, "x")
    for rows in (
        first,
        first,
        scrape(1, at(-4), 0, "x"),
        scrape(1, at(-6, 20), 200, "o"),
    ):
        deliver(start_alerts, "calendar_scrapes", rows)
    assert emitted_changes == [
        [("added", day(-2))],
        [],
        [("added", day(-4)), ("withdrawn", day(-2))],
        [("withdrawn", day(-4))],
    ]


def test_state_key_count_is_bounded_and_flips_are_tracked_per_room(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "warehouse", room_buckets=1)
    landing = tmp_path / "in"
    landing.mkdir()
    first = [
        row
        for room in range(1500)
        for row in scrape(room, at(-6), 0, "ox"[room % 2] * 2)
    ]
    second = [
        row for room in range(0, 1500, 3) for row in scrape(room, at(-2), 0, "xo")
    ]
    for batch_index, rows in enumerate([first, second]):
        arrow_table = table(spark, "calendar_scrapes", rows).toArrow()
        pq.write_table(arrow_table, landing / f"{batch_index}.parquet")
        scrapes = read_stream(spark, "calendar_scrapes", str(landing))
        query = calendars.maintain_flips(scrapes, warehouse)
        query.awaitTermination()
    assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= 512
    assert collect_tuples(
        warehouse["occupancy_flips"], *FLIP_COLUMNS
    ) == samples.expected_flips(first + second)


def test_streaming_and_batch_loads_interleave_on_same_warehouse(
    spark, deliver, tmp_path
):
    rows = samples.generate_random_scrapes(seed=6, rooms=2)
    random.Random(6).shuffle(rows)
    warehouse = Warehouse(spark, tmp_path / "warehouse", room_buckets=2)
    start_query = partial(calendars.maintain_night_history, as_of=TODAY)
    for offset in (0, 2):
        load(warehouse, rows[offset::4])
        deliver(start_query, "calendar_scrapes", rows[offset + 1 :: 4])
    assert collect_tuples(
        warehouse["night_history"], *HISTORY_COLUMNS
    ) == samples.expected_history(rows)
    assert collect_tuples(
        warehouse["occupancy_flips"], *FLIP_COLUMNS
    ) == samples.expected_flips(rows)


def test_forward_demand_is_idempotent_on_batch_replay(spark, deliver, monkeypatch):
    data_dir = get_data_dir("sf0.001")
    rows = collect_dicts(read_table(spark, data_dir, "calendar_scrapes"))
    first, second = split_with_overlap(rows)
    older = [row for row in first if row["scraped_at"] < at(-10)]
    run_stream = partial(
        deliver,
        calendars.maintain_forward_demand,
        "calendar_scrapes",
        inputs=Dataset(spark, data_dir),
    )
    run_stream(older)
    original_publish = Warehouse._publish

    def publish_then_crash(warehouse, *changes):
        original_publish(warehouse, *changes)
        raise RuntimeError("lost before the stream noted its progress")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Warehouse, "_publish", publish_then_crash)
        run_stream(second)
    demand = calendars.forward_demand(run_stream(first), TODAY)
    assert_same_rows(
        collect_dicts(demand), run_sql(build_sql_statement("forward_demand"), data_dir)
    )


def test_price_periods_handle_late_and_duplicate_snapshots(spark, deliver):
    data_dir = get_data_dir("sf0.001")
    for batch in split_with_overlap(
        collect_dicts(read_table(spark, data_dir, "search_snapshots"))
    ):
        warehouse = deliver(search.maintain_price_periods, "search_snapshots", batch)
    expected = run_sql(build_sql_statement("search_price_periods"), data_dir)
    assert_same_rows(collect_dicts(warehouse["search_price_periods"]), expected)


def test_streaming_discovery_matches_batch_definition(spark, deliver):
    data_dir = get_data_dir("sf0.01")
    for batch in split_with_overlap(
        collect_dicts(read_table(spark, data_dir, "raw_fetches"))
    ):
        warehouse = deliver(
            search.maintain_listings, "raw_fetches", batch, Dataset(spark, data_dir)
        )
    expected = run_sql(build_sql_statement("listing_activity"), data_dir)
    assert_same_rows(collect_dicts(search.listing_activity(warehouse)), expected)


def test_late_first_fetch_retracts_retry_results(spark, deliver):
    inputs = samples.inputs(spark, listings=[{"room_id": 1, "title": "Stored"}])
    retry = make_search_fetch(
        5, [make_stay_result(1, title="Retry"), make_stay_result(2, title="Newest")]
    )
    first_attempt = make_search_fetch(4, [make_stay_result(1)])
    older_crawl = make_search_fetch(
        3, [make_stay_result(2, title="Older")], crawl_started_at=at(-2)
    )
    for batch in ([retry], [first_attempt, older_crawl]):
        warehouse = deliver(search.maintain_listings, "raw_fetches", batch, inputs)
    assert collect_tuples(
        search.listing_activity(warehouse),
        "room_id",
        "title",
        "first_seen",
        "snapshot_count",
    ) == [
        (1, "Stored", None, 1),
        (2, "Newest", at(-2), 2),
    ]


def test_search_result_without_rating_preserves_updates_from_other_job(spark, deliver):
    inputs = samples.inputs(spark, listings=[{"room_id": 1, "rating_value": 3.0}])
    run_stream = partial(
        deliver, search.maintain_listings, "raw_fetches", inputs=inputs
    )
    enriched = table(
        spark, "listings", [{"room_id": 1, "rating_value": 4.9, "title": "Edited"}]
    )
    first = make_search_fetch(
        1, [make_stay_result(1, title="Shown")], crawl_started_at=at(-2)
    )
    run_stream([first]).merge("listings", enriched, update_matched)
    listings = run_stream([make_search_fetch(2, [make_stay_result(1)])])["listings"]
    assert collect_tuples(listings, "rating_value", "title", "last_seen") == [
        (4.9, "Edited", at(-1, 6))
    ]


def test_batch_is_retried_on_concurrent_write_conflict(spark, deliver, tmp_path):
    table_name = "listing_markets"
    concurrent_writes = [samples.links("hill", 2)]

    def start_query(stream_df, warehouse):
        def apply_batch(batch):
            warehouse.append_missing(table_name, batch)
            if concurrent_writes:
                concurrent_writer = Warehouse(spark, tmp_path / "warehouse")
                concurrent_writer.append(
                    table_name, table(spark, table_name, concurrent_writes.pop())
                )

        return start_stream("links", stream_df, warehouse, apply_batch)

    warehouse = deliver(start_query, table_name, samples.links("bay", 1))
    assert collect_tuples(warehouse[table_name]) == [(1, "bay"), (2, "hill")]
