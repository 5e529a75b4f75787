"""JSON and HTML parsing for string columns, and JSON serialisation."""

import re
from uuid import uuid4

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    concat,
    encode,
    greatest,
    is_variant_null,
    length,
    lit,
    lower,
    overlay,
    regexp_extract_all,
    regexp_replace,
    repeat,
    replace,
    rpad,
    substring_index,
    to_json,
    transform,
    translate,
    try_parse_json,
    try_variant_get,
    when,
)

from rental_lake.functions.text import regexp_extract_or_null

# Randomly generated to avoid collisions with document content.
_END_SENTINEL = uuid4().hex

# Matches one HTML attribute whose value is quoted, unquoted or absent.
_ATTRIBUTE_PATTERN = (
    r"""[\s/]*+[^\s=>/]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
)


def parse_json_with_sentinel(text: Column) -> Column:
    """Parse a JSON string as the first element of an array that ends with a sentinel.

    Spark's parser stops after the first value and ignores trailing content. The sentinel is the
    second element only if the input is exactly one JSON value, which ``is_valid_json`` checks.
    """
    return try_parse_json(concat(lit("["), text, lit(f',"{_END_SENTINEL}"]')))


def is_valid_json(parsed: Column) -> Column:
    return try_variant_get(parsed, "$[1]", "string").eqNullSafe(_END_SENTINEL)


def get_json_field(parsed: Column, path: str, data_type: str) -> Column:
    """Extract the field at a dotted path, nulling any parts that fail to cast to ``data_type``."""
    return try_variant_get(parsed, f"$[0].{path}", data_type)


def has_json_field(parsed: Column, path: str) -> Column:
    """Check that the field exists and is not JSON null."""
    field = get_json_field(parsed, path, "variant")
    return field.isNotNull() & ~is_variant_null(field)


def extract_script_text(html: Column, element_id: str) -> Column:
    """Extract the content of the first closed script element with this id, or null if absent."""
    escaped_id = re.escape(element_id)
    id_attribute = rf"""\s*+(?i:id)\s*+=\s*+(?:"{escaped_id}"|'{escaped_id}'|{escaped_id}(?=[\s>]))"""
    open_tag = rf"<(?i:script)(?=\s)(?>{_ATTRIBUTE_PATTERN})*?{id_attribute}(?>{_ATTRIBUTE_PATTERN})*+[\s/]*+>"
    close_tag = r"/(?i:script)\s*+>"
    element_pattern = rf"{open_tag}((?:[^<]++|<(?!{close_tag}))*+)<{close_tag}"
    return extract_first_html_match(html, element_pattern)


def extract_first_html_match(html: Column, pattern: str) -> Column:
    """Extract group 1 of the first match, consuming the rest of the page to stop matching early."""
    return regexp_extract_or_null(html, f"{pattern}(?s:.*+)", 1)


def ascii_json(value: Column) -> Column:
    """Serialise a nested value to JSON, formatted like ``ascii_json_array``.

    Null fields are included and numbers are written in decimal notation.
    """
    options = {"ignoreNullFields": "false", "writeNonAsciiCharacterAsCodePoint": "true"}
    up_to_separator = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^",:]++)*+[,:])'
    json_text = _expand_scientific_notation(to_json(value, options))
    spaced = regexp_replace(json_text, up_to_separator, "$1 ")
    parts = regexp_extract_all(spaced, lit(r"\\u.{4}|(?:[^\\]++|\\[^u])++"), 0)
    normalised = transform(
        parts, lambda p: when(p.startswith("\\u"), lower(p)).otherwise(p)
    )
    return replace(array_join(normalised, ""), lit("\x7f"), lit("\\u007f"))


def ascii_json_array(texts: Column) -> Column:
    """Serialise a string array as ``["a", "b"]``, escaping everything outside printable ASCII."""

    def escape_char(char: Column) -> Column:
        code_units = lower(F.hex(encode(char, "UTF-16BE")))
        short_escape = concat(lit("\\"), translate(char, "\b\f\n\r\t", "bfnrt"))
        return (
            when(char.rlike(r'["\\\x08\f\n\r\t]'), short_escape)
            .when(char.rlike("[ -~]"), char)
            .otherwise(regexp_replace(code_units, "(....)", r"\\u$1"))
        )

    def quote_string(text: Column) -> Column:
        chars = regexp_extract_all(text, lit("(?s)."), 0)
        body = when(
            text.rlike(r'["\\]|[^ -~]'), array_join(transform(chars, escape_char), "")
        )
        return concat(lit('"'), body.otherwise(text), lit('"'))

    return concat(lit("["), array_join(transform(texts, quote_string), ", "), lit("]"))


def _expand_scientific_notation(json_text: Column) -> Column:
    """Rewrite JSON numbers such as ``5.0E-4`` in decimal notation.

    Spark uses scientific notation for doubles with a magnitude below 0.001 or at least ten million.
    """
    scientific = r"\d\.\d++E-?\d++"

    def format_decimal(number: Column) -> Column:
        exponent = substring_index(number, "E", -1).cast("int")
        digits = regexp_replace(number, r"\.|0*E.*", "")
        fraction = concat(lit("0."), repeat(lit("0"), -exponent - 1), digits)
        padded = rpad(digits, greatest(length(digits), exponent + 2), "0")
        return when(exponent < 0, fraction).otherwise(
            overlay(padded, lit("."), exponent + 2, 0)
        )

    non_scientific = rf'(?:"(?:[^"\\]++|\\.)*+"|(?!{scientific})[^"])++'
    parts = regexp_extract_all(json_text, lit(f"{scientific}|{non_scientific}"), 0)
    number_pattern = rf"\A{scientific}"
    rewritten = transform(
        parts, lambda p: when(p.rlike(number_pattern), format_decimal(p)).otherwise(p)
    )
    return array_join(rewritten, "")
