"""String cleaning and decoding. Malformed input yields null or a stated default, never an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    concat,
    encode,
    get,
    left,
    length,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    split,
    substr,
    transform,
    trim,
    try_to_binary,
    try_validate_utf8,
    upper,
    url_decode,
    when,
)


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def regexp_extract_or_null(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Extract the first match or one of its capture groups, or null if there is no match.

    ``regexp_extract`` returns '' instead, which sends downstream casts down a slow exception path.
    """
    return get(regexp_extract_all(text, lit(pattern), group), 0)


def normalize_space(text: Column) -> Column:
    """Collapse consecutive Unicode whitespace, including non-breaking spaces, and trim."""
    return trim(regexp_replace(text, r"\p{IsWhite_Space}\p{IsWhite_Space}*+", " "))


def parse_unsigned_int(text: Column, data_type: str) -> Column:
    """Parse a string of ASCII digits, returning null for any other input or on overflow."""
    return when(text.rlike(r"\A[0-9]+\z"), text.try_cast(data_type))


def decode_room_id(opaque_id: Column) -> Column:
    """Extract the trailing room id from a base64-encoded ``StayListing:123``, or 0 if absent."""
    cleaned = regexp_replace(opaque_id, "[^A-Za-z0-9+/=]", "")
    decoded = when(length(cleaned) % 4 == 0, try_to_binary(cleaned, lit("base64")))
    digits = regexp_extract_or_null(try_validate_utf8(decoded), r"(?<![0-9])[0-9]++\z")
    return coalesce(digits.try_cast("bigint"), lit(0))


def encode_room_id(room_id: Column, prefix: str = "StayListing") -> Column:
    """Encode ``room_id`` as a prefixed base64 id. Inverse of ``decode_room_id``."""
    return base64(encode(concat(lit(f"{prefix}:"), room_id.cast("string")), "UTF-8"))


def decode_url_part(text: Column) -> Column:
    """Decode ``+`` and percent escapes, preserving any ``%`` that does not start a valid escape."""
    return url_decode(regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25"))


def camel_case(name: Column) -> Column:
    """Convert to camelCase, leaving the first word as is: ``place_ID_hint`` -> ``placeIdHint``."""

    def convert_word(word: Column, index: Column) -> Column:
        capitalised = concat(upper(left(word, lit(1))), lower(substr(word, lit(2))))
        return when(index == 0, word).otherwise(capitalised)

    return array_join(transform(split(name, "_"), convert_word), "")
