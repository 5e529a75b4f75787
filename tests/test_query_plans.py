"""Tests for physical plan properties that keep jobs fast at scale."""

import re

import pytest

from rental_lake.geo import proximity
from rental_lake.ingest import queries as ingest
from rental_lake.lake import Lake
from rental_lake.metrics import demand
from rental_lake.plans.compaction import compact
from rental_lake.serving import listings
from tests.support import at, get_data_dir, day, table, collect_tuples


@pytest.fixture
def plan_of(spark, capsys):
    def capture_plan(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield capture_plan
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.fixture
def lake(spark):
    return Lake.open(spark, get_data_dir("sf0.001"))


def find_file_scans(plan, table_name):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table_name}.parquet" in line
    ]


@pytest.mark.parametrize(
    "report",
    [
        demand.event_demand_lift,
        proximity.markets_by_box,
        proximity.nearest_comps,
    ],
)
def test_range_lookups_avoid_cross_joins_and_python_udfs(plan_of, lake, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(report(lake))
    )


@pytest.mark.usefixtures("many_tasks")
@pytest.mark.parametrize("report", [listings.tracked_listing_nights])
def test_calendar_feed_is_aggregated_before_any_shuffle(plan_of, lake, report):
    lines = plan_of(report(lake)).splitlines()
    for index, line in enumerate(lines):
        if find_file_scans(line, "calendar_scrapes"):
            plan_nodes = re.findall("Exchange|HashAggregate", "".join(lines[:index]))
            assert plan_nodes[-1] == "HashAggregate"


def test_old_blocks_are_filtered_before_window_sort(plan_of, lake):
    plan_nodes = re.findall(
        r"Window \[bit_or|\(block#\d+ >= ", plan_of(lake.offered_since(day(-9)))
    )
    assert plan_nodes[0].startswith("Window") and plan_nodes[-1].startswith("(block")


def test_pre_resolving_feed_does_not_change_calendars(lake):
    assert collect_tuples(lake.with_feed_resolved().calendars) == collect_tuples(
        lake.calendars
    )


@pytest.mark.parametrize(
    "entry_point",
    [
        ingest.search_price_breakdown,
        ingest.listing_amenities,
    ],
)
def test_response_body_is_parsed_once_before_any_shuffle(spark, plan_of, entry_point):
    plan = plan_of(entry_point(spark, get_data_dir("sf0.001")))
    assert plan.count("parseJson") == 1
    assert "body#" not in plan[: plan.rindex("Exchange")]


def test_pages_are_deduplicated_without_shuffling_sections(spark, plan_of):
    plan = plan_of(ingest.flatten_listing_details(spark, get_data_dir("sf0.001")))
    assert plan.count("parseJson") == 1
    assert not re.search("body#|sections", plan[: plan.rindex("Exchange")])
