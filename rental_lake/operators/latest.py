"""Column-level last-writer-wins merges, ordered by event time rather than arrival time.

Each value's event time is stored in the struct column ``times``. Merges compare these timestamps,
so they are idempotent and independent of event order and batching. A timestamp may be of any
orderable type, and must be unique among the distinct events of a key.

A stored value without a timestamp, such as one from a legacy system, is older than every event.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, struct, when

from rental_lake.operators.merge import new, old, join_old_and_new

TIMESTAMPS_COLUMN = "times"


@dataclass(frozen=True)
class LastWriterWins:
    """Per-column merge rules for a table.

    ``latest`` columns take the latest non-null value, and ``erasing`` columns the latest value even
    if it is null. ``earliest`` columns take the first value, null or not, so a stored value without
    a timestamp never changes. ``greatest`` columns take the maximum and need no timestamp.
    """

    latest: Sequence[str] = ()
    erasing: Sequence[str] = ()
    earliest: Sequence[str] = ()
    greatest: Sequence[str] = ()

    @property
    def timed(self) -> list[str]:
        return [*self.latest, *self.erasing, *self.earliest]

    def times_ddl(self, time_type: str) -> str:
        return f"{TIMESTAMPS_COLUMN} struct<{', '.join(f'{column}: {time_type}' for column in self.timed)}>"

    def condense(
        self, events: DataFrame, keys: Sequence[str], event_time: Column
    ) -> DataFrame:
        """Reduce events to one row per key, with the winning values and ``times`` of their columns."""

        def select_winning_event(column: str) -> Column:
            event = struct(event_time.alias("time"), col(column).alias("value"))
            candidate = (
                when(isnotnull(column), event) if column in self.latest else event
            )
            return (F.min if column in self.earliest else F.max)(candidate).alias(
                column
            )

        timestamped_columns = _get_existing_columns(self.timed, events)
        greatest_columns = _get_existing_columns(self.greatest, events)
        max_values = (F.max(column).alias(column) for column in greatest_columns)
        timestamps = struct(
            *(col(column)["time"].alias(column) for column in timestamped_columns)
        )
        values = {column: col(column)["value"] for column in timestamped_columns}
        aggregated = events.groupBy(*keys).agg(
            *map(select_winning_event, timestamped_columns), *max_values
        )
        return aggregated.withColumns({TIMESTAMPS_COLUMN: timestamps, **values})

    def upsert(
        self, stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert the output of ``condense``. Columns missing from ``incoming`` are unchanged."""
        return self._merge(stored, incoming, keys, "full")

    def update(
        self, stored: DataFrame, incoming: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Like ``upsert``, but events with unmatched keys are ignored."""
        return self._merge(stored, incoming, keys, "left")

    def withdraw(
        self,
        stored: DataFrame,
        originals: DataFrame,
        keys: Sequence[str],
        is_retracted: Callable[[Column], Column],
    ) -> DataFrame:
        """Restore values from ``originals`` where the stored timestamp satisfies ``is_retracted``."""
        update_conditions = {
            column: isnotnull("_new") & is_retracted(old(TIMESTAMPS_COLUMN)[column])
            for column in _get_existing_columns(self.timed, originals)
        }
        joined = join_old_and_new(stored, originals, keys, "left")
        return joined.select(
            self._columns(stored, keys, update_conditions, lambda _: lit(None), ())
        )

    def _merge(
        self, stored: DataFrame, incoming: DataFrame, keys: Sequence[str], how: str
    ) -> DataFrame:
        def should_update(column: str) -> Column:
            stored_time = old(TIMESTAMPS_COLUMN)[column]
            incoming_time = new(TIMESTAMPS_COLUMN)[column]
            if column in self.earliest:
                return isnull("_old") | (incoming_time < stored_time)
            return coalesce(incoming_time > stored_time, incoming_time.isNotNull())

        update_conditions = {
            column: should_update(column)
            for column in _get_existing_columns(self.timed, incoming)
        }
        greatest_columns = _get_existing_columns(self.greatest, incoming)
        columns = self._columns(
            stored,
            keys,
            update_conditions,
            new(TIMESTAMPS_COLUMN).getField,
            greatest_columns,
        )
        return join_old_and_new(stored, incoming, keys, how).select(columns)

    def _columns(
        self,
        stored: DataFrame,
        keys: Sequence[str],
        update_conditions: dict[str, Column],
        get_new_timestamp: Callable[[str], Column],
        greatest_columns: Sequence[str],
    ) -> list[Column]:
        values = {c: col(c) if c in keys else old(c) for c in stored.columns}
        values |= {
            column: F.greatest(old(column), new(column)) for column in greatest_columns
        }
        timestamps = {
            column: old(f"{TIMESTAMPS_COLUMN}.{column}") for column in self.timed
        }
        for column, condition in update_conditions.items():
            values[column] = when(condition, new(column)).otherwise(values[column])
            timestamps[column] = when(condition, get_new_timestamp(column)).otherwise(
                timestamps[column]
            )
        values[TIMESTAMPS_COLUMN] = struct(
            *(ts.alias(column) for column, ts in timestamps.items())
        )
        return [value.alias(column) for column, value in values.items()]


def _get_existing_columns(columns: Sequence[str], df: DataFrame) -> list[str]:
    return [column for column in columns if column in df.columns]
