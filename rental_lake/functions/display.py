"""Numbers read from texts written for people, such as ``Rs. 1,24,500.50`` or ``4,8 (120)``."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_extract, replace, when

from rental_lake.functions.text import regexp_extract_or_null

# Display formats: an unsigned decimal, and a rating followed by its review count.
_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_RATING_PATTERN = r"\A([0-9]+(?:[.,][0-9]+)?) [^ 0-9]*+([0-9]++)[^ ]*+\z"


def _strip_thousands_separators(text: Column) -> Column:
    return replace(coalesce(text, lit("")), lit(","))


def price_amount(text: Column) -> Column:
    """Extract the first number, or 0 if there is none. Only a leading hyphen makes it negative."""
    cleaned = _strip_thousands_separators(text)
    amount = regexp_extract_or_null(cleaned, _NUMBER_PATTERN).try_cast("double")
    return coalesce(
        when(cleaned.startswith("-"), 0 - amount).otherwise(amount), lit(0.0)
    )


def price_currency(text: Column) -> Column:
    """Extract the currency by removing the amount, spaces and hyphens; '' if there is no amount."""
    cleaned = _strip_thousands_separators(text)
    currency = replace(cleaned, regexp_extract_or_null(cleaned, _NUMBER_PATTERN))
    return coalesce(replace(replace(currency, lit(" ")), lit("-")), lit(""))


def without_last_word(text: Column) -> Column:
    """Drop the trailing label and remove spaces: ``₹ 4,500 total`` becomes ``₹4,500``."""
    return replace(regexp_extract(text, r"(?s)\A(.*) ", 1), lit(" "))


def _parse_review_count(text: Column) -> Column:
    return regexp_extract_or_null(text, _RATING_PATTERN, 2).try_cast("int")


def rating_value(text: Column) -> Column:
    """Extract the rating from a string like ``4,8 (120)``; 0 for other formats, such as ``New``."""
    rating = replace(
        regexp_extract_or_null(text, _RATING_PATTERN, 1), lit(","), lit(".")
    ).try_cast("double")
    return when(_parse_review_count(text).isNotNull(), rating).otherwise(0.0)


def review_count(text: Column) -> Column:
    """Extract the first digit sequence after the rating in ``4,8 (120)``; 0 for other formats."""
    return coalesce(_parse_review_count(text), lit(0))
