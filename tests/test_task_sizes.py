"""Exploding packed calendars never produces more rows than fit in a task's memory."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import spark_partition_id, xxhash64

from rental_lake.lake import Lake
from rental_lake.models.bookings import build_booking_dataset
from rental_lake.occupancy import history, queries, store
from rental_lake.occupancy.bitmaps import pack_bitmaps
from rental_lake.occupancy.bookings import compute_booking_lead_times
from rental_lake.serving.queries import occupancy_history_by_market
from rental_lake.sources.scratch import materialize
from rental_lake.sources.warehouse import Warehouse
from rental_lake.streaming import calendars
from rental_lake.streaming.files import read_stream
from tests import samples
from tests.samples import scrape
from tests.support import TODAY, at, day, table, tables, collect_tuples


def make_lake_with_booking(spark):
    """Build a lake with one room and two past nights, both open until the first was booked."""
    rows = (
        scrape(1, at(-20), -5, "oo")
        + scrape(1, at(-15), -5, "oo")
        + scrape(1, at(-8), -5, "xo")
    )
    inputs = {"listings": [{"room_id": 1}], "listing_markets": samples.links("bay", 1)}
    return Lake(tables(spark, calendar_scrapes=rows, **inputs))


def aggregates_by_room_and_night(df, capsys):
    capsys.readouterr()
    df.explain()
    return bool(
        re.search(r"Aggregate\(keys?=\[room_id#[^]]*night#", capsys.readouterr().out)
    )


@pytest.fixture
def write_plan(spark):
    """Return a helper that gets the physical plan of the latest write to a directory."""

    def get_physical_plan(folder):
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = spark._jsparkSession.sharedState().statusStore().executionsList()
        plans = (
            executions.apply(n).physicalPlanDescription()
            for n in reversed(range(executions.size()))
        )
        plan = next(
            p
            for p in plans
            if re.search(rf"Arguments: \S*{re.escape(str(folder))}/", p)
        )
        return plan.split("\n\n")[0].split("== Initial Plan ==")[0]

    return get_physical_plan


def load(warehouse, rows):
    scrapes = table(warehouse.spark, "calendar_scrapes", rows)
    store.load_scrapes(warehouse, pack_bitmaps(scrapes, "price", "currency"), TODAY)


def test_incremental_load_explodes_nights_once_without_shuffling_them(
    spark, tmp_path, write_plan
):
    warehouse = Warehouse(spark, tmp_path)
    load(warehouse, scrape(1, at(-9), 0, "o" * 130))
    load(warehouse, scrape(1, at(-9, 18), 0, "x"))
    plan = write_plan(tmp_path / "night_history")
    assert (
        plan.count("Generate") == 1 and "Exchange" not in plan[: plan.index("Generate")]
    )
    assert collect_tuples(warehouse["night_history"], "night", "status") == [
        (day(0), "blocked_future")
    ]


def test_night_history_avoids_per_night_aggregation(spark, capsys):
    lake = make_lake_with_booking(spark)
    for nights in (lake.night_history, lake.offered_nights):
        assert not aggregates_by_room_and_night(nights, capsys)
        assert collect_tuples(
            nights, "night", "first_open_on", "became_unavailable_on"
        ) == [
            (day(-5), day(-20), day(-8)),
            (day(-4), day(-20), None),
        ]


def test_large_daily_observation_partition_is_split_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(store, "_NIGHTS_PER_TASK", 500, raising=False)
    rows = [row for room in range(200) for row in scrape(room, at(-1), 0, "ox" * 25)]
    warehouse = Warehouse(spark, tmp_path)
    store.merge_observations(
        warehouse, pack_bitmaps(table(spark, "calendar_scrapes", rows), "price")
    )
    row_counts = [
        pq.read_metadata(file).num_rows for file in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == len(rows) and max(row_counts) <= 750


def test_priced_outcomes_avoid_per_night_aggregation(spark, capsys):
    priced_bitmaps = make_lake_with_booking(spark).priced_daily_bitmaps
    outcomes = history.compute_night_outcomes(priced_bitmaps)
    assert not aggregates_by_room_and_night(outcomes, capsys)
    assert not aggregates_by_room_and_night(
        history.get_last_priced_nights(priced_bitmaps), capsys
    )
    assert collect_tuples(outcomes, "night", "last_open_on") == [
        (day(-5), day(-15)),
        (day(-4), day(-8)),
    ]


def test_booking_dataset_avoids_per_night_aggregation(spark, capsys):
    dataset = build_booking_dataset(make_lake_with_booking(spark))
    assert not aggregates_by_room_and_night(dataset, capsys)
    assert collect_tuples(dataset, "night", "decided_on", "was_booked") == [
        (day(-5), day(-15), True),
        (day(-4), day(-15), False),
    ]


def test_lead_times_avoid_per_night_aggregation(spark, capsys):
    lake = make_lake_with_booking(spark)
    lead_times = compute_booking_lead_times(lake.night_history, lake["listing_markets"])
    assert not aggregates_by_room_and_night(lead_times, capsys)
    assert collect_tuples(
        lead_times, "market_id", "booked_nights", "mean_lead_days"
    ) == [("bay", 1, 3.0)]


def test_history_by_market_avoids_per_night_aggregation(spark, capsys, tmp_path):
    for name in ("calendar_scrapes", "listing_markets"):
        pq.write_table(
            make_lake_with_booking(spark)[name].toArrow(), tmp_path / f"{name}.parquet"
        )
    nights = occupancy_history_by_market(spark, str(tmp_path))
    assert not aggregates_by_room_and_night(nights, capsys)
    assert collect_tuples(nights, "night", "market_id", "status") == [
        (day(-5), "bay", "occupied_inferred"),
        (day(-4), "bay", "vacant"),
    ]


def test_stream_materializes_packed_calendars_with_prices(spark, tmp_path, monkeypatch):
    prices = [(80.5, "USD"), (None, "USD"), (0.0, None), (80.5, "EUR")]
    latest_scrape = scrape(1, at(-1), 0, "oxx" * 20)
    for row, (price, currency) in zip(latest_scrape, prices * 15, strict=True):
        row.update(price=price, currency=currency)
    rows = latest_scrape + [
        row for n in range(2, 12) for row in scrape(1, at(-n), 0, "o" * 60)
    ]
    table(spark, "calendar_scrapes", rows).write.parquet(str(tmp_path / "feed"))
    row_counts = []

    def materialize_and_count(*args):
        materialized_df = materialize(*args)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(calendars, "materialize", materialize_and_count)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    feed = read_stream(spark, "calendar_scrapes", str(tmp_path / "feed"))
    calendars.maintain_night_history(feed, warehouse, as_of=TODAY).awaitTermination()
    columns = ("night", "available", "price", "currency")
    assert collect_tuples(warehouse["calendars"], *columns) == [
        tuple(map(r.get, columns)) for r in latest_scrape
    ]
    assert max(row_counts) < len(rows) / 10


def test_exploded_nights_are_written_without_sort(spark, tmp_path, write_plan):
    warehouse = Warehouse(spark, tmp_path)
    load(warehouse, scrape(1, at(-9), 0, "o" * 130) + scrape(1, at(-8), 0, "x" * 130))
    expected_counts = {
        "calendar_observations": 260,
        "night_history": 130,
        "occupancy_flips": 130,
    }
    for name, expected_count in expected_counts.items():
        plan = write_plan(tmp_path / name)
        assert "Sort" not in plan[: plan.index("Generate")], name
        assert warehouse[name].count() == expected_count


def test_large_observation_batch_is_shuffled_once(
    spark, tmp_path, monkeypatch, write_plan
):
    monkeypatch.setattr(store, "_NIGHTS_PER_TASK", 50)
    snapshots = [(at(-1), "o" * 70), (at(-1, 18), "x")]
    rows = [
        row
        for n in range(20)
        for time, pattern in snapshots
        for row in scrape(n, time, 0, pattern)
    ]
    warehouse = Warehouse(spark, tmp_path)
    scrapes = table(spark, "calendar_scrapes", rows)
    store.merge_observations(warehouse, materialize(pack_bitmaps(scrapes, "price")))
    assert write_plan(tmp_path / "calendar_observations").count("Exchange") == 1
    actual = collect_tuples(
        warehouse["calendar_observations"], "room_id", "night", "available"
    )
    assert actual == [(room, day(0), False) for room in range(20)]


@pytest.fixture
def one_core(spark):
    """Size partitions for a single core to simulate data that is large relative to the cluster."""
    spark.conf.set("spark.sql.leafNodeDefaultParallelism", "1")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.parallelismFirst", "false")
    yield
    spark.conf.unset("spark.sql.leafNodeDefaultParallelism")
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.parallelismFirst")


def make_incompressible_room_ids(spark):
    """Generate five million incompressible room IDs (40 MB)."""
    return spark.range(0, 5_000_000, 1, 4).select(xxhash64("id").alias("room_id"))


@pytest.mark.usefixtures("one_core")
def test_large_feed_scan_uses_small_partitions_at_low_parallelism(spark, tmp_path):
    make_incompressible_room_ids(spark).write.parquet(
        str(tmp_path / "calendar_scrapes.parquet")
    )
    feed = Lake.open(spark, str(tmp_path))["calendar_scrapes"]
    partition_sizes = [
        size for _, size in collect_tuples(feed.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 5_000_000 and max(partition_sizes) < 2_500_000


@pytest.mark.usefixtures("one_core")
def test_large_shuffle_read_uses_small_partitions_at_low_parallelism(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    shuffled_df = make_incompressible_room_ids(warehouse.spark).repartition("room_id")
    partition_sizes = [
        size
        for _, size in collect_tuples(shuffled_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 5_000_000 and max(partition_sizes) < 2_500_000


def shuffles_exploded_nights(df, capsys):
    capsys.readouterr()
    df.explain()
    return (
        "hashpartitioning(room_id" in capsys.readouterr().out.partition("Generate")[0]
    )


def make_feed_with_market_links(spark, folder):
    """Write a feed of two rooms with a booked night each: one in two markets, one in none."""
    rows = [
        r
        for n in (1, 2)
        for r in scrape(n, at(-9), -5, "o") + scrape(n, at(-8), -5, "x")
    ]
    links = samples.links("bay", 1) + samples.links("hill", 1)
    for name, df in tables(spark, calendar_scrapes=rows, listing_markets=links).items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.usefixtures("many_tasks")
def test_lead_times_join_markets_before_exploding(spark, capsys, tmp_path):
    lead_times = queries.booking_lead_times(
        spark, make_feed_with_market_links(spark, tmp_path)
    )
    assert not shuffles_exploded_nights(lead_times, capsys)
    metrics = collect_tuples(lead_times, "market_id", "booked_nights", "mean_lead_days")
    assert metrics == [("bay", 1, 3.0), ("hill", 1, 3.0)]


@pytest.mark.usefixtures("many_tasks")
def test_history_by_market_joins_markets_before_exploding(spark, capsys, tmp_path):
    nights = occupancy_history_by_market(
        spark, make_feed_with_market_links(spark, tmp_path)
    )
    assert not shuffles_exploded_nights(nights, capsys)
    assert collect_tuples(nights, "room_id", "market_id") == [
        (1, "bay"),
        (1, "hill"),
        (2, None),
    ]
