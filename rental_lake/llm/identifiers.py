"""Detect personal identifiers (PII) with regular expressions and validation checks."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    concat,
    forall,
    length,
    lit,
    lower,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rental_lake.llm.spans import let, matches


@dataclass(frozen=True)
class IdentifierKind:
    """Detection rules for one kind of identifier.

    ``pattern`` is a Java regular expression. ``cue`` is a cheaper prefilter regex that must match
    every text that ``pattern`` matches. Matches that fail ``is_valid`` are dropped. ``normalise``
    converts an identifier to its canonical form.
    """

    name: str
    pattern: str
    cue: str
    is_valid: Callable[[Column], Column] = lambda _: lit(True)
    normalise: Callable[[Column], Column] = lower


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_valid_ipv4(value: Column) -> Column:
    return forall(split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_valid_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            product = digits.substr(-position, lit(1)).cast("int") * (2 - position % 2)
            return acc + when(product > 9, product - 9).otherwise(product)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return when(length(digits).between(14, 19), checksum % 10 == 0).otherwise(False)

    return let(_extract_digits(value), passes_luhn)


def _is_valid_phone_number(value: Column) -> Column:
    return length(_extract_digits(value)).between(10, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They prevent quadratic
# backtracking and stack overflows on long runs of letters or digits.
IDENTIFIER_KINDS = (
    IdentifierKind(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
    ),
    IdentifierKind(
        "ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "[0-9]", _is_valid_ipv4
    ),
    IdentifierKind(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        "[0-9]",
        _is_valid_card_number,
        _extract_digits,
    ),
    IdentifierKind(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        "[0-9]",
        _is_valid_phone_number,
        _extract_digits,
    ),
)


def find_identifiers(
    text: Column, kinds: Sequence[IdentifierKind] = IDENTIFIER_KINDS
) -> Column:
    """Return the identifiers in ``text`` as an array of (start, rank, end, kind, entity).

    Results are sorted by start and then by ``rank``, the index of their kind in ``kinds``. Kinds
    are matched independently and may overlap. ``entity`` is a hash shared by all mentions of the
    same identifier. Null text returns an empty array.
    """

    def find_spans(rank: int, kind: IdentifierKind) -> Column:
        return transform(
            matches(text, kind.pattern, kind.is_valid),
            lambda match: struct(
                match["start"].alias("start"),
                lit(rank).alias("rank"),
                match["end"].alias("end"),
                lit(kind.name).alias("kind"),
                xxhash64(lit(kind.name), kind.normalise(match["value"])).alias(
                    "entity"
                ),
            ),
        )

    prefilter_pattern = "|".join(dict.fromkeys(kind.cue for kind in kinds))
    spans = sort_array(
        concat(*(find_spans(rank, kind) for rank, kind in enumerate(kinds)))
    )
    return when(text.rlike(prefilter_pattern), spans).otherwise(array())
