"""Tests for column expressions on well-formed inputs and edge cases."""

import base64
import json
import math
import random
from datetime import date, datetime
from urllib.parse import unquote_plus

import pytest
from pyspark.sql import functions as F

from rental_lake.functions import dates, display, documents, text
from rental_lake.sources.dataset import create_dataframe
from tests.support import collect_dicts


@pytest.fixture
def apply(spark):
    """Return a helper that evaluates a column expression on each input value."""

    def evaluate(expression, values, data_type="string"):
        df = create_dataframe(
            spark, [{"value": value} for value in values], f"value {data_type}"
        )
        return [
            row["out"]
            for row in collect_dicts(df.select(expression(F.col("value")).alias("out")))
        ]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_outputs(expression, expected):
        assert dict(zip(expected, apply(expression, expected), strict=True)) == expected

    return assert_outputs


def test_price_amount_and_currency(check):
    prices = {
        "$1,234.50": (1234.5, "$"),
        "-100 USD": (-100.0, "USD"),
        "Rs. 1,24,500.50": (124500.5, "Rs."),
        "₹\u00a0900": (900.0, "₹\u00a0"),
        "−₹40": (40.0, "−₹"),
        "₹-40": (40.0, "₹"),
        "5 x 5.": (5.0, "x."),
        "N/A": (0.0, ""),
        "٣": (0.0, ""),
        None: (0.0, ""),
    }
    check(display.price_amount, {raw: amount for raw, (amount, _) in prices.items()})
    check(
        display.price_currency, {raw: currency for raw, (_, currency) in prices.items()}
    )


def test_strips_label_from_total_price(check):
    check(
        display.without_last_word,
        {"₹ 4,500 total": "₹4,500", "₹9 total": "₹9", "₹9": "", "": ""},
    )


def test_rating_and_review_count(check):
    ratings = {
        "4.85 (12)": (4.85, 12),
        "4,8 (1,204)": (4.8, 1),
        "5 3": (5.0, 3),
        "4.8 (12) reviews": (0.0, 0),
        "4.8\u00a0(12)": (0.0, 0),
        "4.8 (99999999999)": (0.0, 0),
        "4.8 reviews": (0.0, 0),
        "New": (0.0, 0),
        None: (0.0, 0),
    }
    check(display.rating_value, {raw: value for raw, (value, _) in ratings.items()})
    check(display.review_count, {raw: count for raw, (_, count) in ratings.items()})


def test_room_id_encoding_round_trip(apply):
    ids = [1, 12345, 2**53 + 1, 2**63 - 1]
    assert (
        apply(lambda col: text.decode_room_id(text.encode_room_id(col)), ids, "bigint")
        == ids
    )


def test_invalid_room_ids_decode_to_zero(check):
    def to_base64(raw: bytes) -> str:
        return base64.b64encode(raw).decode()

    check(
        text.decode_room_id,
        {
            f"{to_base64(b'Stay:77')[:4]}\n%{to_base64(b'Stay:77')[4:]}": 77,
            to_base64(b"Stay:77").rstrip("="): 0,
            to_base64(b"Stay:77x"): 0,
            to_base64(b"\xffStay:77"): 0,
            to_base64(b"Stay:" + b"9" * 20): 0,
            "%%%": 0,
            "====": 0,
            "": 0,
            None: 0,
        },
    )


def test_normalize_space_collapses_whitespace(check):
    check(
        text.normalize_space,
        {
            "  hello   world  ": "hello world",
            "\ta\u00a0\u2003b\n": "a b",
            "a \u202fb\x85c\u3000": "a b c",
            "a\u200bb": "a\u200bb",
        },
    )


def test_url_decoding_matches_stdlib(apply):
    parts = [
        "Entire+home%2Fapt",
        "caf%C3%A9",
        "50%",
        "%2",
        "%zz%41",
        "%2B+",
        "é%20",
        "%%41",
        "%FF",
    ]
    assert apply(text.decode_url_part, parts) == [unquote_plus(part) for part in parts]


def test_camel_case(check):
    check(
        text.camel_case,
        {"ne_lat": "neLat", "place_ID_hint": "placeIdHint", "A__b_": "AB"},
    )


def test_parses_only_valid_iso_dates_and_timestamps(check):
    invalid_dates = dict.fromkeys(
        ["2026-02-30", "2026-2-3", "2026-02-03 ", "2026-02-03\n", "0000-01-01"]
    )
    check(dates.iso_date, {"2024-02-29": date(2024, 2, 29), **invalid_dates})
    invalid_times = dict.fromkeys(
        ["2026-01-31T08:05:00", "2026-01-31T24:00:00Z", "last week", None]
    )
    check(
        dates.iso_utc_time,
        {"2026-01-31T08:05:00Z": datetime(2026, 1, 31, 8, 5), **invalid_times},
    )


def test_valid_json_requires_exactly_one_value(check):
    valid = ['{"a": 1}', " [] ", "null", '"text"', '{"a": 1, "a": 2}']
    invalid = [
        '{"a": 1} x',
        '{"a": 1}]',
        '{"a":',
        "{'a': 1}",
        "[1,]",
        "NaN",
        "1, 2",
        "",
        " ",
        None,
    ]
    check(
        lambda body: documents.is_valid_json(documents.parse_json_with_sentinel(body)),
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )


def test_extracts_script_text_by_exact_id(check):
    long_text = "<b>x" * 50_000
    check(
        lambda html: documents.extract_script_text(html, "state-0"),
        {
            '<script id="state-0">a</script>': "a",
            "<SCRIPT type=x async id='state-0' data-n=\">\">a\n<b</SCRIPT >": "a\n<b",
            '<script id="state-01">a</script><script id="state-0"></script>': "",
            f'<script id="state-0">{long_text}</script>': long_text,
            '<script data-id="state-0">a</script>': None,
            "<script title=' id=\"state-0\"'>a</script>": None,
            '<div id="state-0">a</div>': None,
            '<script id="state-0">cut off': None,
        },
    )


def test_ascii_json_serializes_doubles_without_scientific_notation(apply):
    literals = (
        "-0.0005 0.00000125 0.001 5.0 10000000.0 12345678.9 120000000000.0".split()
    )
    rows = [
        {"text": '1.0E-4 \\" 2.0E9', "number": float(number)} for number in literals
    ]
    expected = [
        f'{{"text": {json.dumps(rows[0]["text"])}, "number": {n}}}' for n in literals
    ]
    assert (
        apply(documents.ascii_json, rows, "struct<text: string, number: double>")
        == expected
    )


def test_ascii_json_array_matches_stdlib(apply):
    arrays = [[], [""], ["A", "B"], ['q"\\/', "é₹😀", "\n\t\b\f\r\x01\x7f", '", "']]
    assert apply(documents.ascii_json_array, arrays, "array<string>") == list(
        map(json.dumps, arrays)
    )


def reference_geohash(latitude: float, longitude: float) -> str:
    def to_bits(coordinate: float, half_width: float) -> list[int]:
        midpoint, bits = 0.0, []
        for _ in range(15):
            half_width /= 2
            bits.append(int(coordinate > midpoint))
            midpoint += half_width if coordinate > midpoint else -half_width
        return bits

    interleaved = "".join(
        f"{x}{y}"
        for x, y in zip(to_bits(longitude, 180), to_bits(latitude, 90), strict=True)
    )
    return "".join(
        "0123456789bcdefghjkmnpqrstuvwxyz"[int(interleaved[i : i + 5], 2)]
        for i in range(0, 30, 5)
    )
