"""Find and replace text spans using Spark's built-in functions.

Positions are zero-based code point offsets, and a span's end is exclusive. No operation is
O(text length * span count), so long texts with many matches are safe to process.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    concat_ws,
    element_at,
    exists,
    floor,
    get,
    greatest,
    length,
    lit,
    nvl,
    regexp_extract_all,
    reverse,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

_PAGE_SIZE = 1024


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Spark would recompute it at every use in a lambda."""
    return get(transform(array(value), lambda bound: body(bound)), 0)


def _powers_of_two(items: Column) -> Column:
    """Return the powers of two from 1 up to the size of ``items``."""
    exponents = sequence(lit(0), length(F.bin(size(items))) - 1)
    return transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))


def running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute running sums or maxima of non-negative numbers with a Hillis-Steele prefix scan."""

    def scan_step(totals: Column, stride: Column) -> Column:
        return transform(
            totals,
            lambda total, i: combine(total, nvl(get(totals, i - stride), lit(0))),
        )

    return let(
        numbers, lambda bound: aggregate(_powers_of_two(bound), bound, scan_step)
    )


def binary_search(entries: Column, key: Column) -> Column:
    """Return the value for ``key`` in a sorted array of (key, value), or null if it is absent."""

    def advance(index: Column, step: Column) -> Column:
        return when(get(entries, index + step)["key"] <= key, index + step).otherwise(
            index
        )

    candidate = get(
        entries, aggregate(reverse(_powers_of_two(entries)), lit(0), advance)
    )
    return let(candidate, lambda entry: when(entry["key"] == key, entry["value"]))


def matches(
    text: Column,
    pattern: str,
    predicate: Callable[[Column], Column] = lambda _: lit(True),
) -> Column:
    """Return leftmost non-overlapping matches that satisfy ``predicate`` as (start, end, value)."""

    def locate_matches(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        segment_lengths = zip_with(
            gaps, values, lambda gap, value: length(gap) + length(value)
        )
        spans = zip_with(
            values,
            running(segment_lengths, lambda a, b: a + b),
            lambda value, end: struct(
                (end - length(value)).alias("start"),
                end.alias("end"),
                value.alias("value"),
            ),
        )
        accepted = F.filter(spans, lambda match: predicate(match["value"]))
        return when(exists(values, lambda value: predicate(value)), accepted).otherwise(
            array()
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def pages(text: Column) -> Column:
    """Split text into fixed-size pages for ``slice_paged_text``.

    Calling ``substring`` on the full text would scan it from the start every time.
    """
    return regexp_extract_all(text, lit(f"(?s).{{1,{_PAGE_SIZE}}}"), 0)


def slice_paged_text(paged: Column, start: Column, end: Column) -> Column:
    """Return the substring of a paged text between two positions, which may be out of bounds."""
    start = greatest(start, lit(0))
    first_page, last_page = (
        floor(position / _PAGE_SIZE).cast("int") for position in (start, end)
    )
    page_text = concat_ws(
        "", transform(sequence(first_page, last_page), lambda i: get(paged, i))
    )
    return page_text.substr(start % _PAGE_SIZE + 1, end - start)


def replace_spans(
    text: Column, spans: Column, replace: Callable[[Column, Column], Column]
) -> Column:
    """Replace ``spans``, which must be sorted by start and may overlap.

    ``replace`` receives a span and the number of its characters not covered by earlier spans.
    Fully covered spans are skipped.
    """

    def join_segments(spans: Column, paged: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, i: Column) -> Column:
            prev_end = nvl(get(max_ends, i - 1), lit(0))
            start = greatest(span["start"], prev_end)
            segment = concat(
                slice_paged_text(paged, prev_end, start),
                replace(span, span["end"] - start),
            )
            return when(span["end"] > prev_end, segment)

        tail = slice_paged_text(
            paged, element_at(max_ends, -1), size(paged) * _PAGE_SIZE
        )
        return concat_ws("", transform(spans, build_segment), tail)

    def apply_replacements(spans: Column) -> Column:
        max_ends = running(spans["end"], lambda a, b: greatest(a, b))
        replaced = let(
            pages(text),
            lambda p: let(max_ends, lambda ends: join_segments(spans, p, ends)),
        )
        return when(size(spans) > 0, replaced).otherwise(text)

    return let(spans, apply_replacements)
