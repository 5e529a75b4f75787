"""Keyset (cursor) and offset pagination with a bounded page size."""

import base64
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    lit,
    to_json,
    translate,
)

from rental_lake.operators.ranking import add_row_numbers


@dataclass(frozen=True)
class SortKey:
    """A sort column and its direction. Nulls sort last in both directions."""

    column: str
    descending: bool = False


def to_sort_columns(sort_keys: Sequence[SortKey]) -> list[Column]:
    return [
        (desc_nulls_last if k.descending else asc_nulls_last)(k.column)
        for k in sort_keys
    ]


def validate_limit(limit: int, max_limit: int) -> None:
    if not 1 <= limit <= max_limit:
        raise ValueError(f"limit must be from 1 to {max_limit}, not {limit}")


def page(
    df: DataFrame,
    sort_keys: Sequence[SortKey],
    limit: int,
    max_limit: int,
    offset: int = 0,
    after: str = "",
) -> DataFrame:
    """Return up to ``limit`` rows, each with a ``cursor``. End ``sort_keys`` with a unique key.

    For the next page, pass the last row's cursor as ``after``. The cursor predicate is pushed down
    to the scan and each task retains at most one page, so the last page costs no more than the
    first. Rows inserted between requests do not shift pages. ``offset`` is also supported, but
    requires sorting and numbering all rows.
    """
    validate_limit(limit, max_limit)
    if offset < 0:
        raise ValueError(f"offset must be 0 or more, not {offset}")
    if after:
        df = df.where(
            _is_after_cursor(df, sort_keys, _decode_cursor(after, len(sort_keys)))
        )
    if offset:
        numbered = add_row_numbers(df, [], to_sort_columns(sort_keys), "_position")
        df = numbered.where(col("_position") > offset).drop("_position")
    return (
        df.orderBy(*to_sort_columns(sort_keys))
        .limit(limit)
        .withColumn("cursor", _encode_cursor(sort_keys))
    )


def _encode_cursor(sort_keys: Sequence[SortKey]) -> Column:
    """Encode a row's sort key values as a URL-safe Base64 string."""
    values = to_json(array(*(col(key.column).cast("string") for key in sort_keys)))
    return translate(F.base64(values.cast("binary")), "+/\r\n", "-_")


def _decode_cursor(cursor: str, expected_length: int) -> list[str | None]:
    try:
        values = json.loads(base64.urlsafe_b64decode(cursor))
    except ValueError:
        values = None
    is_valid = isinstance(values, list) and all(
        isinstance(v, str | None) for v in values
    )
    if not is_valid or len(values) != expected_length:
        raise ValueError(f"after must be the cursor of an earlier page, not {cursor!r}")
    return values


def _is_after_cursor(
    df: DataFrame, sort_keys: Sequence[SortKey], values: Sequence[str | None]
) -> Column:
    predicate = lit(False)
    for key, raw_value in reversed(list(zip(sort_keys, values, strict=True))):
        column = col(key.column)
        value = lit(raw_value).cast(df.schema[key.column].dataType)
        if raw_value is None:
            predicate = column.isNull() & predicate
        else:
            sorts_after = column < value if key.descending else column > value
            predicate = column.isNull() | sorts_after | ((column == value) & predicate)
    return predicate
