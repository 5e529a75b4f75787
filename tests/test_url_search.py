"""Test search URL filters on four listings against hand-computed matches. All data is synthetic."""

import pytest

from rental_lake.lake import Lake
from rental_lake.serving.listings import ListingSearch, search_listings
from rental_lake.serving.url_search import crawl_coverage
from tests import samples
from tests.samples import make_search_fetch, make_snapshot, make_stay_result
from tests.support import at, collect_tuples

BASE_URL = "https://stays.example.org/s/bay/homes?"

LISTING_COLUMNS = (
    "room_id",
    "latitude",
    "longitude",
    "bedrooms",
    "person_capacity",
    "property_type",
)
LISTINGS = [
    (1, 15.5, 73.75, 2, 4, "Entire home/apt"),
    (2, 15.6, 73.9, 0, 2, "Hut"),
    (3, -33.9, None, 3, None, "hut"),
    (4, None, None, None, None, None),
]

EXPECTED_MATCHES = {
    "": {1, 2, 3, 4},
    "sw_lat=15.5&sw_lng=73.75&ne_lat=15.5&ne_lng=73.75": {1},
    "sw_lat=14&sw_lng=72&ne_lat=15.6&ne_lng=73.9": {1, 2},
    "sw_lat=0&sw_lng=50&ne_lat=15.59&ne_lng=90": {1},
    "sw_lat=-999&sw_lng=-999&ne_lat=999&ne_lng=999": {1, 2},
    "sw_lat=16&sw_lng=73&ne_lat=15&ne_lng=74": set(),
    "neLat=-0": {3},
    "sw_lat=1e1&price_min=0&min_bedrooms=-1&adults=two&adults=9&price_max=": {
        1,
        2,
        3,
        4,
    },
    "price_min=100&price_min=999&price_max=100.0": {1},
    "price_max=300#min_bedrooms=1": {1, 2},
    "min_bedrooms=1.5&adults=4": {1},
    "min_beds=1": set(),
    "room_types%5B%5D=Entire+home%2Fapt&room_types[]=Hut&room_types=Hut": {1, 2},
}


def make_lake(spark, fetches=()):
    inputs = samples.inputs(
        spark,
        listings=[dict(zip(LISTING_COLUMNS, row, strict=True)) for row in LISTINGS],
        search_snapshots=[make_snapshot(1, 100.0), make_snapshot(2, 300.0)]
        + [make_snapshot(3, 50.0, at(-9)), make_snapshot(3, None)],
        raw_fetches=fetches,
    )
    return Lake(inputs)


@pytest.mark.usefixtures("many_tasks")
def test_crawl_coverage_is_measured_against_listings_matching_url(spark):
    results = [
        make_stay_result(1),
        make_stay_result(1),
        make_stay_result(4),
        make_stay_result(99),
        make_stay_result("unreadable"),
    ]
    fetches = [
        make_search_fetch(fetch_id, results, crawl_id=query, url=BASE_URL + query)
        for fetch_id, query in enumerate(EXPECTED_MATCHES)
    ]
    expected = []
    for query, rooms in sorted(EXPECTED_MATCHES.items()):
        found_count = len(rooms & {1, 4})
        expected.append(
            (
                query,
                "bay",
                len(rooms),
                3,
                found_count,
                found_count / len(rooms) if rooms else None,
            )
        )
    assert collect_tuples(crawl_coverage(make_lake(spark, fetches * 2))) == expected


def test_filters_come_from_first_search_request_even_if_it_failed(spark):
    fetches = [
        samples.fetch(1, "map", None, url=BASE_URL + "adults=9"),
        make_search_fetch(
            2,
            [make_stay_result(3)],
            url=BASE_URL + "adults=2",
            market_id="hill",
            http_status=500,
        ),
        make_search_fetch(3, [make_stay_result(2)]),
        make_search_fetch(4, [], url=BASE_URL + "adults=2", crawl_id="empty"),
    ]
    assert collect_tuples(crawl_coverage(make_lake(spark, fetches))) == [
        ("crawl", "hill", 2, 1, 1, 0.5),
        ("empty", "bay", 2, 0, 0, 0.0),
    ]
    assert crawl_coverage(make_lake(spark)).isEmpty()


def test_search_by_url_returns_matching_listings(spark):
    lake = make_lake(spark)
    for query, rooms in EXPECTED_MATCHES.items():
        assert {
            row[0] for row in collect_tuples(search_listings(lake, BASE_URL + query))
        } == rooms, query
    filtered_search = ListingSearch(url=BASE_URL + "price_max=300", min_bedrooms=1)
    assert collect_tuples(
        search_listings(lake, filtered_search), "room_id", "price"
    ) == [(1, 100.0)]
