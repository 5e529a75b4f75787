"""Tests for cursor-based pagination over ordered results."""

import random

import pytest

from rental_lake.lake import Lake
from rental_lake.serving.listings import paginate_market_listings, market_listings
from rental_lake.serving.paging import SortKey, page, to_sort_columns
from tests import samples
from tests.support import at, get_data_dir, make_df, collect_dicts, collect_tuples


def collect_all_pages(fetch_page):
    rows = collect_dicts(fetch_page(""))
    while page_rows := collect_dicts(fetch_page(rows[-1]["cursor"])):
        rows += page_rows
    return rows


@pytest.mark.parametrize("descending", [False, True])
def test_cursor_pagination_handles_ties_nulls_and_special_characters(spark, descending):
    rng = random.Random(1)
    texts = [None, "", "null", '"é😀\\' * 30]
    rows = [
        (rng.choice(texts), rng.choice([None, 0.1 + 0.2, -1e-9]), n) for n in range(40)
    ]
    rows = make_df(spark, "text string, amount double, id int", rows)
    order = [
        SortKey("text", descending),
        SortKey("amount", not descending),
        SortKey("id"),
    ]
    actual = collect_all_pages(lambda cursor: page(rows, order, 3, 10, after=cursor))
    expected = collect_dicts(rows.orderBy(*to_sort_columns(order)))
    assert [row["id"] for row in actual] == [row["id"] for row in expected]


def test_cursor_pagination_matches_offset_pagination(spark):
    rng = random.Random(2)
    rooms = [2**60 + n for n in range(45)]
    timestamps = [None, at(-2), at(-1), at(-1, 12 + 1 / 3.6e9)]
    inputs = samples.inputs(
        spark,
        listings=[
            {"room_id": room, "last_seen": rng.choice(timestamps)} for room in rooms
        ],
        listing_markets=samples.links("bay", *rooms[:40], 404)
        + samples.links("hill", *rooms[30:]),
        search_snapshots=[
            samples.make_snapshot(room, rng.random(), at(-n))
            for room in rooms[::2]
            for n in (1, 2)
        ],
    )
    lake = Lake(inputs)
    paginated_df = paginate_market_listings(lake).where("market_id = 'bay'")
    expected = [
        row[1:]
        for row in collect_tuples(
            paginated_df, "row_offset", "room_id", "last_search_price"
        )
    ]
    cards = collect_all_pages(
        lambda cursor: market_listings(lake, "bay", 7, after=cursor)
    )
    assert [(card["room_id"], card["last_search_price"]) for card in cards] == expected
    assert collect_dicts(market_listings(lake, "bay", 7, offset=35)) == cards[35:]
    assert (
        collect_dicts(market_listings(lake, "bay", 2, 3, cards[9]["cursor"]))
        == cards[13:15]
    )


def test_cursor_pagination_pushes_down_filter_and_avoids_full_sort(spark, capsys):
    listings_df = Lake.open(spark, get_data_dir("sf0.001"))["listings"].select(
        "room_id"
    )
    order = [SortKey("room_id")]
    room, cursor = page(listings_df, order, 5, 10).collect()[-1]
    page(listings_df, order, 5, 10, after=cursor).explain("formatted")
    plan = capsys.readouterr().out
    assert f"GreaterThan(room_id,{room})" in plan
    assert "TakeOrderedAndProject" in plan and "Exchange" not in plan


@pytest.mark.parametrize("cursor", ["?", "é", "e30=", "WzFd", "WyIxIiwiMiJd"])
def test_rejects_invalid_cursor(spark, cursor):
    with pytest.raises(ValueError, match="must be the cursor"):
        page(spark.range(3), [SortKey("id")], 1, 1, after=cursor)
