"""Builders for small test inputs. All markets, rooms, hosts and responses are synthetic."""

import base64
import json
import random
from collections import defaultdict
from datetime import date

from rental_lake.sources.warehouse import Warehouse
from tests.support import TODAY, at, day, sort_rows, tables

INPUT_TABLES = (
    "markets",
    "demand_events",
    "listings",
    "listing_markets",
    "search_snapshots",
    "price_quotes",
    "review_guests",
    "comp_set_members",
    "calendar_scrapes",
    "property_feeds",
    "sync_run_log",
    "raw_fetches",
)


def inputs(spark, **rows):
    """Build all input tables, leaving unspecified ones empty."""
    return tables(spark, **(dict.fromkeys(INPUT_TABLES, ()) | rows))


def create_warehouse(spark, folder, **rows):
    return Warehouse(spark, str(folder / "warehouse"), inputs(spark, **rows))


def market(market_id, **columns):
    defaults = {"name": market_id, "regulation": "Low", "active": True}
    return {"market_id": market_id} | defaults | columns


def links(market_id, *rooms):
    return [{"market_id": market_id, "room_id": room} for room in rooms]


def make_snapshot(room_id, price, as_of=at(-1), market_id="bay", **columns):
    key = {"as_of": as_of, "market_id": market_id, "room_id": room_id}
    return key | {"search_price": price} | columns


def scrape(room_id, scraped_at, start_offset, availability, price=None):
    """Build a row per ``availability`` flag: ``o`` is open, ``x`` closed, a space is skipped."""
    base_row = {"room_id": room_id, "scraped_at": scraped_at, "received_at": scraped_at}
    base_row |= {"price": price, "market_id": "bay"}
    return [
        base_row | {"night": day(start_offset + i), "available": flag == "o"}
        for i, flag in enumerate(availability)
        if flag != " "
    ]


def generate_random_scrapes(seed, rooms=4):
    """Generate scrapes with gaps, past nights, same-day rescrapes and duplicate rows."""
    rng, rows = random.Random(seed), []
    for room in range(1, rooms + 1):
        for offset in rng.sample(range(-40, 0), 12):
            for hour in rng.sample(range(24), rng.choice([1, 1, 2, 3])):
                flags = "".join(rng.choices("ooooxx ", k=rng.choice([3, 20, 80])))
                price = rng.choice([None, 0.0, 900.0, 1_200.0])
                rows += scrape(
                    room, at(offset, hour), offset - rng.randrange(3), flags, price
                )
    return rows + rng.sample(rows, len(rows) // 10)


def group_observations_by_night(rows):
    """Map each (room, night) to its daily (date, available) observations, oldest first."""
    latest_times = {}
    for row in sorted(rows, key=lambda row: row["scraped_at"]):
        latest_times[row["room_id"], row["scraped_at"].date()] = row["scraped_at"]
    timelines = defaultdict(set)
    for row in rows:
        if latest_times[row["room_id"], row["scraped_at"].date()] == row["scraped_at"]:
            timelines[row["room_id"], row["night"]].add(
                (row["scraped_at"].date(), row["available"])
            )
    return {room_night: sorted(timeline) for room_night, timeline in timelines.items()}


def expected_flips(rows):
    return sorted(
        (*room_night, current[0])
        for room_night, timeline in group_observations_by_night(rows).items()
        for previous, current in zip(timeline, timeline[1:], strict=False)
        if previous[1] and not current[1]
    )


def expected_history(rows, today: date = TODAY):
    first_flips = {
        (room, night): dt for room, night, dt in reversed(expected_flips(rows))
    }
    statuses = {
        (True, True): "vacant",
        (True, False): "always_blocked",
        (False, True): "open_future",
        (False, False): "blocked_future",
    }
    history = []
    for (room, night), timeline in group_observations_by_night(rows).items():
        flipped_on = first_flips.get((room, night))
        is_open = timeline[-1][1]
        status = "occupied_inferred" if flipped_on else statuses[night < today, is_open]
        history.append((room, night, status, flipped_on, is_open, len(timeline)))
    return sort_rows(history)


def expected_calendars(rows):
    latest_times = {
        row["room_id"]: row["scraped_at"]
        for row in sorted(rows, key=lambda r: r["scraped_at"])
    }
    latest_rows = (
        row for row in rows if row["scraped_at"] == latest_times[row["room_id"]]
    )
    return sort_rows(
        {(r["room_id"], r["night"], r["available"], r["price"]) for r in latest_rows}
    )


def nest_value(path, value):
    for key in reversed(path.split(".")):
        value = {key: value}
    return value


def fetch(fetch_id, kind, body, **columns):
    return {
        "fetch_id": fetch_id,
        "kind": kind,
        "crawl_id": "crawl",
        "market_id": "bay",
        "crawl_started_at": at(-1, 6),
        "fetched_at": at(-1, 7),
        "url": "https://stays.example.org/",
        "http_status": 200,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    } | columns


def make_stay_result(room_id, price="₹1,000", **members):
    return {
        "__typename": "StaySearchResult",
        "demandStayListing": {
            "id": base64.b64encode(f"Stay:{room_id}".encode()).decode()
        },
        "structuredDisplayPrice": nest_value("primaryLine.price", price),
    } | members


def make_search_fetch(fetch_id, results, cursor="", next_cursor=None, **columns):
    payload = {
        "searchResults": results,
        "paginationInfo": {"nextPageCursor": next_cursor},
    }
    body = nest_value("data.presentation.staysSearch.results", payload)
    return fetch(fetch_id, "search", body, page_cursor=cursor, **columns)


def section(type_name, **members):
    return {"__typename": type_name, **members}


def make_host_section(host_id, **members):
    return section("HostProfileSection", hostAvatar={"userID": host_id}, **members)


def make_details_fetch(
    fetch_id, room_id, facts=(), sections=(), overview=(), amenities=None, **columns
):
    root = {
        **nest_value(
            "metadata.loggingContext.eventDataLogging",
            None if facts is None else dict(facts),
        ),
        **nest_value(
            "sbuiData.sectionConfiguration.root.sections",
            [{"sectionData": s} for s in overview],
        ),
        "sections": [{"section": content} for content in sections],
    }
    data = {
        **nest_value("presentation.stayProductDetailPage.sections", root),
        **nest_value("node.pdpPresentation.amenities.seeAllAmenitiesGroups", amenities),
    }
    state = json.dumps(
        {"niobeClientData": [["key", {"data": data}]]}, ensure_ascii=False
    )
    html = f'<html><script id="data-deferred-state-0">{state}</script></html>'
    return fetch(fetch_id, "details", html, room_id=room_id, **columns)


def make_calendar_fetch(fetch_id, room_id, days, **columns):
    body = nest_value(
        "data.merlin.pdpAvailabilityCalendar.calendarMonths", [{}, {"days": days}]
    )
    return fetch(fetch_id, "calendar", body, room_id=room_id, **columns)


def make_calendar_day(offset, available=True, **members):
    return {"calendarDate": day(offset).isoformat(), "available": available} | members


def make_price_fetch(fetch_id, room_id, price, nights=2, **columns):
    sidebar = nest_value("structuredDisplayPrice.primaryLine.originalPrice", price)
    sections = [{"sectionId": "BOOK_IT_SIDEBAR", "section": sidebar}]
    body = nest_value(
        "data.presentation.stayProductDetailPage.sections.sections", sections
    )
    request = {
        "check_in": day(30),
        "check_out": day(30 + nights),
        "adults": 1,
        "currency": "INR",
    }
    return fetch(
        fetch_id, "price", body, room_id=room_id, **({"request": request} | columns)
    )


def make_review_fetch(fetch_id, room_id, ratings, **columns):
    """Build a fetch for one page of reviews from (review_id, rating) pairs."""
    reviews = [{"id": review_id, "rating": rating} for review_id, rating in ratings]
    body = nest_value(
        "data.presentation.stayProductDetailPage.reviews.reviews", reviews
    )
    return fetch(fetch_id, "reviews", body, room_id=room_id, **columns)
