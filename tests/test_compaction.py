"""Tests that compaction reduces the file count without affecting reads or subsequent loads."""

import pytest

from rental_lake.monitoring.quality import calendar_totals
from rental_lake.occupancy.bitmaps import pack_bitmaps
from rental_lake.occupancy.store import merge_observations
from rental_lake.plans.compaction import compact
from rental_lake.sources.warehouse import Warehouse
from tests.samples import links, scrape
from tests.support import at, day, table, collect_tuples
from tests.test_occupancy import load
from tests.test_small_batches import assert_loaded


def test_compaction_drops_superseded_rows_without_affecting_later_loads(
    spark, tmp_path
):
    warehouse = Warehouse(spark, tmp_path, room_buckets=2)
    initial_batch = scrape(1, at(-9), 0, "o" * 100) + scrape(1, at(-8, 6), 0, "x" * 100)
    initial_batch += scrape(2, at(-8), 0, "xx")
    shorter_rescrape = scrape(1, at(-8, 18), 0, "xo")
    for batch in (initial_batch, shorter_rescrape):
        load(warehouse, batch)
    stats_by_table = {stats.table: stats for stats in compact(warehouse)}
    for name in (
        "calendars",
        "calendar_observations",
        "occupancy_flips",
        "night_history",
    ):
        files, stats = warehouse[name].inputFiles(), stats_by_table[name]
        assert len(files) == stats.files_after < stats.files_before
        assert 0 < stats.bytes_after < stats.bytes_before
        assert spark.read.parquet(*files).count() == warehouse[name].count()
    assert_loaded(warehouse, initial_batch + shorter_rescrape)

    paths_before = set(tmp_path.rglob("*"))
    assert all(stats.files_before == stats.files_after for stats in compact(warehouse))
    assert set(tmp_path.rglob("*")) == paths_before

    late_batch = initial_batch + scrape(2, at(-9), 0, "ox")
    load(warehouse, late_batch)
    assert_loaded(warehouse, late_batch + shorter_rescrape)


def test_compaction_skips_observation_partition_from_single_load(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    name = "calendar_observations"
    initial = (
        scrape(1, at(-9), 0, "oo")
        + scrape(1, at(-8, 6), 0, "ox")
        + scrape(2, at(-8), 0, "o")
    )
    for rows in (initial, scrape(1, at(-8, 18), 0, "x")):
        merge_observations(
            warehouse, pack_bitmaps(table(spark, "calendar_scrapes", rows), "price")
        )
    expected = collect_tuples(warehouse[name])
    dirs_before = warehouse.folders(name, [day(-9)])
    compact(warehouse)
    assert warehouse.folders(name, [day(-9)]) == dirs_before
    assert len(warehouse.folders(name, [day(-8)])) == 1
    assert collect_tuples(warehouse[name]) == expected
    assert collect_tuples(calendar_totals(warehouse)) == [
        ("daily_observations", day(0), 3, 2, 1),
        ("daily_observations", day(1), 1, 1, 0),
    ]


def test_compaction_rejects_unknown_table(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown tables: rooms"):
        compact(Warehouse(spark, tmp_path), ["hosts", "rooms"])
