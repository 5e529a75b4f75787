"""Tests for parsing raw responses. Malformed response bodies are intentional."""

from collections import defaultdict
from contextlib import suppress
from datetime import date
from urllib.parse import parse_qsl, urlsplit

from rental_lake.ingest import pages, property_feeds, reviews, search, urls
from rental_lake.ingest.responses import validate_fetches
from rental_lake.sources.dataset import read_table
from tests import samples
from tests.samples import (
    fetch,
    nest_value,
    make_details_fetch,
    make_search_fetch,
    section,
    make_stay_result,
)
from tests.support import at, get_data_dir, day, table, collect_tuples


def make_raw_fetches_df(spark, *fetches):
    return table(spark, "raw_fetches", fetches)


def test_fetch_validation_reports_first_failed_check(spark):
    valid_fetch = make_search_fetch(8, [])
    fetches_df = make_raw_fetches_df(
        spark,
        fetch(1, "Search", "{}", http_status=500),
        valid_fetch | {"fetch_id": 2, "http_status": None},
        fetch(3, "calendar", ""),
        fetch(4, "map", None),
        fetch(5, "details", "<html></html>", room_id=1),
        valid_fetch | {"fetch_id": 6, "body": valid_fetch["body"] + "}"},
        fetch(
            7,
            "price",
            nest_value("data.presentation.stayProductDetailPage.sections", None),
            room_id=1,
        ),
        valid_fetch,
        valid_fetch,
    )
    assert collect_tuples(
        validate_fetches(fetches_df), "fetch_id", "verdict", "deliveries"
    ) == [
        (1, "unknown_kind", 1),
        (2, "http_error", 1),
        (3, "no_room", 1),
        (4, "empty_body", 1),
        (5, "no_state", 1),
        (6, "bad_json", 1),
        (7, "no_root", 1),
        (8, "ok", 2),
    ]


def test_result_index_is_preserved_with_skipped_or_malformed_results(spark):
    verbose_price = nest_value("secondaryLine.price", "₹9 total before taxes")
    results = [
        section("Banner"),
        None,
        "text",
        make_stay_result(1, structuredDisplayPrice=verbose_price),
        make_stay_result(
            2, title="", badges=[{}, nest_value("loggingContext.badgeType", "TOP")]
        ),
        make_stay_result(
            3, badges=7, structuredDisplayPrice=[], contextualPictures={"picture": "x"}
        ),
        make_stay_result(
            4,
            title="Hut",
            demandStayListing=nest_value("location.coordinate.latitude", ""),
        ),
    ]
    cards_df = search.extract_result_cards(
        search.parse_search(make_raw_fetches_df(spark, make_search_fetch(1, results)))
    )
    assert collect_tuples(
        cards_df, "result_index", "room_id", "title", "badges", "unit_amount"
    ) == [
        (4, 2, None, ["", "TOP"], 1000.0),
        (5, 3, None, [], None),
        (6, 0, "Hut", [], 1000.0),
    ]


def test_map_results_are_matched_to_ids_by_position(spark):
    payload = {
        "mapSearchResults": [
            section("Banner"),
            *(make_stay_result(9) for _ in range(4)),
        ],
        "staysInViewport": [
            {"listingId": listing_id} for listing_id in ("1", "2", "-3", "9" * 20)
        ],
    }
    fetches_df = make_raw_fetches_df(
        spark,
        fetch(
            1, "map", nest_value("data.presentation.staysSearch.mapResults", payload)
        ),
    )
    cards_df = search.extract_map_cards(search.parse_map(fetches_df))
    assert collect_tuples(cards_df, "result_index", "room_id") == [
        (1, 2),
        (2, 0),
        (3, 0),
        (4, 0),
    ]


def test_fee_uses_last_matching_line_item(spark):
    def make_line_item(description, price, type_name="DefaultExplanationLineItem"):
        return section(type_name, description=description, priceString=price)

    details = [
        {
            "items": [
                make_line_item("Cleaning fee", "₹1"),
                make_line_item("service fee", "₹2"),
            ]
        },
        {},
        {
            "items": [
                make_line_item("Cleaning fee", "$3"),
                make_line_item("Long stay discount", "-₹4"),
            ]
        },
    ]
    result = make_stay_result(
        1, structuredDisplayPrice=nest_value("explanationData.priceDetails", details)
    )
    fetches_df = make_raw_fetches_df(spark, make_search_fetch(1, [result]))
    cards_df = search.extract_result_cards(
        search.parse_search(fetches_df, explained=True)
    )
    assert collect_tuples(search.extract_fees(cards_df)) == [
        (1, 0, 1, 3.0, "$", None, None, None, None)
    ]
    amounts = collect_tuples(
        search.explode_price_breakdown(cards_df), "item_index", "amount"
    )
    assert amounts == [(0, 1.0), (1, 2.0), (2, 3.0), (3, -4.0)]


def test_pagination_reports_each_stop_reason(spark):
    def make_page(fetch_id, crawl_id, cursor, next_cursor, cards=1, **columns):
        return make_search_fetch(
            fetch_id,
            [make_stay_result(1)] * cards,
            cursor,
            next_cursor,
            crawl_id=crawl_id,
            **columns
        )

    fetches_df = make_raw_fetches_df(
        spark,
        make_page(1, "a", "", "stale"),
        make_page(2, "a", "", "p2", fetched_at=at(-1, 8)),
        make_page(3, "a", "p2", ""),
        make_page(4, "b", "", "p2"),
        make_page(5, "b", "p2", "p2"),
        make_page(6, "c", "", "p2"),
        make_page(7, "c", "p2", None, http_status=429),
        make_page(8, "d", "", "p2", cards=0),
        make_page(9, "d", "p2", None),
        make_page(10, "e", "p2", None),
    )
    chains_df = search.resolve_page_chains(search.parse_search(fetches_df))
    assert collect_tuples(chains_df, "fetch_id", "page_number", "stop_reason") == [
        (2, 1, None),
        (3, 2, "end"),
        (4, 1, None),
        (5, 2, "loop"),
        (6, 1, "broken"),
        (8, 1, "no_results"),
    ]


def test_profile_host_id_takes_precedence_even_when_blank(spark):
    avatar = nest_value("loggingEventData.eventData.pdpContext.hostId", "summary")
    overview = [section("PdpHostOverviewDefaultSection", hostAvatar=avatar)]
    fetches_df = make_raw_fetches_df(
        spark,
        make_details_fetch(1, 1, overview=overview),
        make_details_fetch(
            2,
            1,
            sections=[samples.make_host_section("a"), samples.make_host_section("b")],
        ),
        make_details_fetch(
            3, 1, sections=[samples.make_host_section("")], overview=overview
        ),
        make_details_fetch(4, 1, facts=None),
        make_details_fetch(5, None),
    )
    hosts = collect_tuples(
        pages.extract_listing_pages(pages.parse_pages(fetches_df)),
        "fetch_id",
        "host_id",
    )
    assert hosts == [(1, "summary"), (2, "b"), (3, None)]


def test_page_entries_are_indexed_across_groups_and_sections(spark):
    additional_rules = {
        "title": "Additional rules",
        "html": {"htmlText": "No\u00a0 drums"},
    }
    rules = [
        {"title": "A", "items": [{"title": "Quiet"}, additional_rules]},
        {},
        {"items": [{}]},
    ]
    sections = [
        section("PoliciesSection", houseRulesSections=rules),
        section("AmenitiesSection"),
    ]
    groups = [
        {"title": "Empty"},
        {"title": "Bath", "amenities": [{"title": "Tub"}, {}]},
    ]
    fetches_df = make_raw_fetches_df(
        spark,
        make_details_fetch(1, 1, sections=sections, amenities=groups),
        make_details_fetch(2, 1, amenities=groups),
    )
    pages_df = pages.extract_listing_pages(pages.parse_pages(fetches_df))
    assert collect_tuples(
        pages.explode_page_entries(pages_df),
        "entry_kind",
        "entry_index",
        "label",
        "detail",
    ) == [
        ("additional_rules", 0, "A", "No drums"),
        ("house_rule", 0, "A", "Quiet"),
        ("house_rule", 1, None, None),
    ]
    amenities = collect_tuples(
        pages.explode_page_amenities(pages_df), "fetch_id", "group_index", "title"
    )
    assert amenities == [(1, 1, None), (1, 1, "Tub")]


def test_room_counts_use_first_matching_overview_item(spark):
    def make_page(fetch_id, room_id, *titles):
        items = [{"title": title} for title in titles]
        overview = [section("PdpOverviewV2Section", overviewItems=items)]
        return make_details_fetch(fetch_id, room_id, overview=overview)

    fetches_df = make_raw_fetches_df(
        spark,
        make_page(
            1,
            1,
            "16+ Guests",
            "Studio",
            "2 bedrooms",
            "two beds",
            "3 beds",
            "1.5 shared baths",
        ),
        make_page(2, 2, "4 guests"),
        make_page(3, 2, "Half-bath", None, "1 bedside lamp"),
    )
    room_counts = collect_tuples(
        pages.get_latest_room_counts(
            pages.extract_listing_pages(pages.parse_pages(fetches_df))
        )
    )
    assert room_counts == [(1, 1, 16.0, 0.0, 3.0, 1.5), (2, 3, None, None, None, 0.5)]


def test_review_deduplication_keeps_latest_record(spark):
    records = [
        {"id": "r", "reviewer": {"country": "A"}},
        {"id": ""},
        {"id": "r", "createdAt": "x"},
    ]
    body = nest_value(
        "data.presentation.stayProductDetailPage.reviews.reviews", records
    )
    parsed_df = reviews.parse_reviews(
        make_raw_fetches_df(spark, fetch(1, "reviews", body, room_id=4))
    )
    latest_df = reviews.get_latest_reviews(parsed_df).drop("rating", "fetch_id")
    assert collect_tuples(latest_df) == [(4, "r", None, None, None, at(-1, 7))]
    assert collect_tuples(reviews.reviews_without_id(parsed_df)) == [
        (1, "no_review_id")
    ]


def test_feed_applies_corrections_and_rejects_invalid_records(spark):
    rent = {
        "feed": "rent",
        "market_id": "bay",
        "bedrooms": 2,
        "as_of": day(0),
        "amount": 9.0,
    }
    overrides = [
        {},
        {"amount": None},
        {"feed": "sale"},
        {"feed": None},
        {"as_of": None},
    ]
    records = [
        rent | override | {"record_id": i} for i, override in enumerate(overrides)
    ]
    feeds_df = table(spark, "property_feeds", records * 2)
    latest = collect_tuples(
        property_feeds.get_latest_valid_records(feeds_df),
        "record_id",
        "amount",
        "currency",
    )
    assert latest == [(1, None, "INR")]
    invalid = collect_tuples(
        property_feeds.get_invalid_records(feeds_df), "record_id", "reason"
    )
    assert invalid == [(2, "no_item"), (3, "unknown_feed"), (4, "no_date")]


def parse_url_filters(url):
    filters = defaultdict(list)
    for key, value in parse_qsl(urlsplit(url).query):
        key = key.removesuffix("[]")
        words = key.split("_")
        camel_key = "".join(
            words[:1] + [word[:1].upper() + word[1:].lower() for word in words[1:]]
        )
        key_overrides = {"zoom": "zoomLevel"} | {
            name: name for name in urls.SNAKE_CASE_FILTERS
        }
        filters[key_overrides.get(key, camel_key)].append(value)
    defaults = {name: [value] for name, value in urls.DEFAULT_FILTERS.items()}
    with suppress(ValueError):
        start, end = (
            date.fromisoformat(filters.get(k, [""])[0]) for k in ("checkin", "checkout")
        )
        defaults["priceFilterNumNights"] = [str((end - start).days)]
    return defaults | filters


def test_url_filters_match_stdlib(spark):
    edge_case_urls = [
        "https://stays.example.org/s",
        "https://stays.example.org/s#part?zoom=1",
        "https://stays.example.org/s?a_b=1&&aB=2&a_b[]=1&a_b[][]=3&=4&x&y=&z==&q=%zz%41+?#w=5",
        "https://stays.example.org/s?checkin=2026-07-08&checkin=x&checkout=2026-07-01&channel=A",
    ]
    edge_cases_df = make_raw_fetches_df(
        spark,
        *(fetch(-i, "map", None, url=url) for i, url in enumerate(edge_case_urls, 1))
    )
    fetches_df = read_table(spark, get_data_dir("sf0.01"), "raw_fetches").union(
        edge_cases_df
    )
    requests = set(
        collect_tuples(fetches_df.where("kind IN ('search', 'map')"), "fetch_id", "url")
    )
    expected = [
        (i, *param) for i, url in requests for param in parse_url_filters(url).items()
    ]
    assert collect_tuples(urls.extract_url_filters(fetches_df)) == sorted(expected)
