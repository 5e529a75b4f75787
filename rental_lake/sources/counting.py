"""Counting rows while they are written, so that the run log costs no job of its own."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from rental_lake.sources.scratch import materialize


class RowCounter:
    """The number of rows in one write."""

    def __init__(self) -> None:
        self._observation = Observation()

    def watch(self, rows: DataFrame) -> DataFrame:
        """Apply this last before writing: only a final stage counts a repeated task once."""
        return rows.observe(self._observation, F.count("*").alias("rows"))

    @property
    def rows(self) -> int:
        """The count, once the write has ended."""
        return self._observation.get["rows"]


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    count = RowCounter()
    return materialize(count.watch(rows)), count.rows
