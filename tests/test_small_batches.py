"""Small batches write only new row versions and produce the same tables as a large batch."""

import random

import duckdb
import pyarrow.parquet as pq
import pytest

from rental_lake.occupancy.bitmaps import get_block_id
from rental_lake.operators.merge import upsert_coalesce, upsert_replace
from rental_lake.plans.compaction import compact
from rental_lake.sources.warehouse import Warehouse
from tests import samples
from tests.samples import scrape
from tests.support import at, day, table, collect_tuples
from tests.test_occupancy import CALENDAR_COLUMNS, FLIP_COLUMNS, HISTORY_COLUMNS, load


def count_rows_on_disk(folder):
    return sum(pq.read_metadata(file).num_rows for file in folder.rglob("*.parquet"))


def watched_rooms(count):
    """Build scrapes for rooms numbered from 100, each with 130 nights, every other one flipped."""
    snapshots = [(at(-9), "oo" * 65), (at(-8), "xo" * 65)]
    rooms = range(100, 100 + count)
    return [
        row
        for room in rooms
        for time, pattern in snapshots
        for row in scrape(room, time, -45, pattern)
    ]


def assert_loaded(warehouse, rows):
    assert collect_tuples(
        warehouse["night_history"], *HISTORY_COLUMNS
    ) == samples.expected_history(rows)
    assert collect_tuples(
        warehouse["occupancy_flips"], *FLIP_COLUMNS
    ) == samples.expected_flips(rows)
    assert collect_tuples(
        warehouse["calendars"], *CALENDAR_COLUMNS
    ) == samples.expected_calendars(rows)
    expected = [
        (*key, *obs)
        for key, days in samples.group_observations_by_night(rows).items()
        for obs in days
    ]
    actual = collect_tuples(
        warehouse["calendar_observations"], "room_id", "night", "as_of", "available"
    )
    assert actual == sorted(expected)


def listings(spark, rooms, **columns):
    return table(spark, "listings", [{"room_id": room, **columns} for room in rooms])


@pytest.mark.parametrize("rooms", [10, 100])
def test_rows_written_per_scrape_are_independent_of_room_count(spark, tmp_path, rooms):
    warehouse = Warehouse(spark, tmp_path, room_buckets=1)
    load(warehouse, watched_rooms(rooms))
    before = count_rows_on_disk(tmp_path)
    load(warehouse, scrape(100, at(-7), -44, "x"))
    # Expect one calendar, observation and bitmap row, plus the affected block's flips and nights.
    block_nights = [
        n for n in range(130) if get_block_id(day(n - 45)) == get_block_id(day(-44))
    ]
    flip_count = 1 + sum(n % 2 == 0 for n in block_nights)
    observed_block_count = warehouse["observed_blocks"].count()
    assert (
        count_rows_on_disk(tmp_path) - before - observed_block_count
        == 3 + flip_count + len(block_nights)
        < 134
    )


def test_duckdb_can_read_latest_versions_from_parquet(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, room_buckets=1)
    load(warehouse, watched_rooms(2))
    load(warehouse, scrape(100, at(-8, 18), -45, "o"))
    files = [
        file.removeprefix("file://")
        for file in warehouse["occupancy_flips"].inputFiles()
    ]
    rows = duckdb.sql(
        f"""SELECT room_id, night, detected_on FROM read_parquet({files})
        QUALIFY version = max(version) OVER (PARTITION BY room_id, block) AND NOT is_empty"""
    ).fetchall()
    assert sorted(rows) == collect_tuples(warehouse["occupancy_flips"], *FLIP_COLUMNS)
    assert {room for room, *_ in rows} == {101}


def test_new_versions_insert_update_and_delete_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, room_buckets=2)
    initial = watched_rooms(80)
    late = samples.generate_random_scrapes(seed=3, rooms=2)
    random.Random(3).shuffle(late)
    truncated = scrape(100, at(-8, 18), -45, "o")
    extended = scrape(100, at(-8, 20), -45, "xxx")
    batches = [
        initial,
        late[: len(late) // 2] + truncated,
        late[len(late) // 3 :] + extended,
    ]
    for batch in batches:
        load(warehouse, batch)
    for name in (
        "calendars",
        "calendar_observations",
        "daily_bitmaps",
        "occupancy_flips",
    ):
        assert len({folder.split("/")[0] for folder in warehouse.folders(name)}) == 3
    assert_loaded(warehouse, initial + late + truncated + extended)
    observations = warehouse["calendar_observations"]
    recent = observations.where(observations["as_of"] >= day(-8))
    assert collect_tuples(
        warehouse.read_since("calendar_observations", day(-8))
    ) == collect_tuples(recent)


def test_merge_writes_only_changed_rows(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path, room_buckets=1)

    def merge_and_count_written(rooms, beds):
        before = count_rows_on_disk(tmp_path)
        warehouse.merge("listings", listings(spark, rooms, beds=beds), upsert_coalesce)
        return count_rows_on_disk(tmp_path) - before

    assert merge_and_count_written(range(50), 1) == 50
    assert merge_and_count_written(range(4), 2) == 4
    assert merge_and_count_written(range(4), 2) == 0
    assert merge_and_count_written(range(3, 9), 3) == 6
    assert merge_and_count_written([0, 50], 4) == 2
    expected = list(enumerate([4, 2, 2] + [3] * 6 + [1] * 41 + [4]))
    assert collect_tuples(warehouse["listings"], "room_id", "beds") == expected
    compact(warehouse, ["listings"])
    assert spark.read.parquet(*warehouse["listings"].inputFiles()).count() == 51
    assert collect_tuples(warehouse["listings"], "room_id", "beds") == expected


def test_unpartitioned_table_supports_row_versions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.replace(
        "hosts", table(spark, "hosts", [{"host_id": str(n)} for n in range(10)])
    )
    warehouse.merge(
        "hosts", table(spark, "hosts", [{"host_id": "0", "name": "A"}]), upsert_replace
    )
    assert count_rows_on_disk(tmp_path) == 11
    assert collect_tuples(warehouse["hosts"], "name") == [(None,)] * 9 + [("A",)]
