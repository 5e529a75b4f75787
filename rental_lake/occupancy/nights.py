"""Compute per-night facts from the packed daily bitmaps of each room and block.

Grouping unpacked observations by night would keep a hash entry for every night in a task, while
Spark sizes tasks by their packed bytes. Instead, the days of each room and block are collected into
one row and aggregated within it, so a task holds only one block of nights in memory at a time.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bit_get,
    bit_or,
    coalesce,
    col,
    collect_list,
    date_from_unix_date,
    get,
    inline,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)

from rental_lake.functions.arrays import last_element
from rental_lake.occupancy.bitmaps import BLOCK_NIGHTS

# Joins a DataFrame to another table, using ``room_id`` as the only join key.
RoomJoin = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Night:
    """A night's bit offset in its block, and the packed ``days`` that observed it, oldest first."""

    offset: Column
    days: Column

    @property
    def date(self) -> Column:
        return date_from_unix_date(col("block") * BLOCK_NIGHTS + self.offset)

    def is_in(self, bitmap: Column) -> Column:
        return bit_get(bitmap, self.offset) == 1

    def where(self, condition: Callable[[Column], Column]) -> "Night":
        """Return a copy of this night with ``days`` filtered by the condition."""
        return Night(self.offset, F.filter(self.days, condition))

    def held_by(self, bitmap: str) -> "Night":
        return self.where(lambda day: self.is_in(day[bitmap]))

    def first_day_in(self, bitmap: str) -> Column:
        """Return the first day with this night's bit set, checking the oldest as a fast path."""
        oldest = get(self.days, 0)
        fast_path = when(self.is_in(oldest[bitmap]), oldest["as_of"])
        return coalesce(fast_path, array_min(self.held_by(bitmap).days["as_of"]))

    def last_day(self) -> Column:
        return last_element(self.days)["as_of"]

    def last(self, column: str) -> Column:
        """Return the column's value on the latest day, or null if there is none."""
        latest = last_element(self.days)
        return when(latest["as_of"].isNotNull(), latest[column])


def aggregate_per_night(
    daily: DataFrame,
    build_facts: Callable[[Night], Sequence[Column]],
    extra_columns: Sequence[str] = (),
    bitmap: str = "seen",
    join: RoomJoin | None = None,
) -> DataFrame:
    """Return one row per room, block and night in ``bitmap``, with the ``build_facts`` columns.

    ``build_facts`` can use each day's ``as_of``, ``open`` and ``extra_columns``. The optional
    ``join`` is applied while the nights are still packed, which avoids a later shuffle or sort.
    """

    def aggregate_night(offset: Column) -> Column:
        def build_night_struct(days: Column) -> Column:
            night = Night(offset, days)
            return struct(night.date.alias("night"), *build_facts(night))

        # Bind the filtered days to a lambda argument so they are evaluated once for all facts.
        observed_days = Night(offset, col("_days")).held_by(bitmap).days
        return transform(array(observed_days), build_night_struct)[0]

    sorted_days = sort_array(
        collect_list(struct("as_of", bitmap, "open", *extra_columns))
    )
    all_offsets = sequence(lit(0), lit(BLOCK_NIGHTS - 1))
    offsets = F.filter(all_offsets, lambda offset: bit_get("_nights", offset) == 1)
    timelines = daily.groupBy("room_id", "block").agg(
        sorted_days.alias("_days"), bit_or(bitmap).alias("_nights")
    )
    if join:
        timelines = join(timelines)
    return timelines.select("*", inline(transform(offsets, aggregate_night))).drop(
        "_days", "_nights"
    )
