"""Tests for listing page records and the skipped-response report."""

import json
from rental_lake.lake import Lake
from rental_lake.plans import intake, queries
from rental_lake.serving.listings import listing_record
from tests import samples
from tests.samples import (
    make_calendar_day,
    make_calendar_fetch,
    make_details_fetch,
    make_search_fetch,
    section,
    make_stay_result,
)
from tests.support import collect_dicts, collect_tuples


def overview(*items):
    return [
        section(
            "PdpOverviewV2Section", overviewItems=[{"title": item} for item in items]
        )
    ]


def test_listing_record_uses_defaults_for_missing_fields(spark):
    rules = [{"title": "No pets", "icon": "PAW"}]
    rules += [{"title": "Additional rules", "html": {"htmlText": "Quiet"}}]
    sections = [
        samples.make_host_section("h", subtitle="Since 2020"),
        section(
            "PoliciesSection",
            houseRulesSections=[{"title": "Rules", "items": rules}, {}],
        ),
        section("PdpHighlightsSection", highlights=[{"icon": "KEY"}]),
    ]
    fetches = [
        make_details_fetch(1, 7, {"valueRating": 4.5}, sections, overview("2 beds"))
    ]
    lake = Lake(samples.inputs(spark, raw_fetches=fetches))
    (record,) = collect_dicts(listing_record(lake, 7))
    assert record["host"] == {
        "id": "h",
        "name": "",
        "joined_on": "Since 2020",
        "description": "",
    }
    assert record["house_rules"] == {
        "aditional": "Quiet",
        "general": [
            {"title": "Rules", "values": rules[:1]},
            {"title": "", "values": []},
        ],
    }
    assert record["highlights"] == [{"title": "", "subtitle": "", "icon": "KEY"}]
    assert record["sub_description"] == {"title": "", "items": ["2 beds"]}
    assert [record["rating"][name] for name in ("value", "accuracy")] == [4.5, 0]
    assert (record["home_tier"], record["images"], record["language"]) == (None, [], "")


def test_skipped_records_are_reported_for_every_response_type(spark, tmp_path):
    malformed_price = samples.nest_value("secondaryLine.price", "₹9 total before taxes")
    results = [
        make_stay_result(1),
        None,
        {"__typename": "Ad"},
        make_stay_result(2, structuredDisplayPrice=malformed_price),
        make_stay_result(""),
    ]
    valid_fetch = make_search_fetch(1, results)
    fetches = [
        valid_fetch,
        valid_fetch,
        # Deliberately corrupt the body to mimic valid JSON followed by an end-of-document sentinel.
        valid_fetch
        | {"fetch_id": 2, "body": valid_fetch["body"] + ',"end of document"] junk'},
        samples.fetch(3, "weather", "{}"),
        make_details_fetch(4, 1, facts=None),
        make_calendar_fetch(5, 1, [make_calendar_day(0, calendarDate="soon"), None]),
        samples.make_price_fetch(6, 1, "on request"),
        samples.make_price_fetch(7, 1, "₹800", request=None),
    ]
    warehouse = samples.create_warehouse(spark, tmp_path, raw_fetches=fetches)
    intake.report_all_skipped(warehouse)
    assert collect_tuples(
        warehouse["skipped_responses"], "fetch_id", "reason", "scope", "skipped"
    ) == [
        (1, "bad_total", "item", 1),
        (1, "no_room_id", "item", 1),
        (1, "not_a_stay", "item", 2),
        (2, "bad_json", "response", 1),
        (3, "unknown_kind", "response", 1),
        (4, "no_details", "response", 1),
        (5, "bad_night", "item", 2),
        (5, "no_nights", "response", 1),
        (6, "unpriced", "response", 1),
        (7, "bad_request", "response", 1),
    ]
