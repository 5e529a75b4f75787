"""Loading a feed by the files that have arrived, so that no time stamp can hide a row."""

from collections.abc import Collection
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bool_or, col, collect_set, isnull, lit

from rental_lake.sources.dataset import Dataset
from rental_lake.sources.warehouse import Warehouse


class PendingFiles:
    """Those files of a feed that are new or changed, or that ``job`` took only for some markets.

    Their names come to the driver, as they do for any reader. A feed that is given as a DataFrame
    has no files to go by, and is new as a whole.
    """

    def __init__(self, warehouse: Warehouse, feed: str, job: str):
        self._warehouse, self._feed = warehouse, feed
        self._files: list[Row] | None = None
        if isinstance(warehouse.inputs, Dataset) and warehouse.inputs.has_files(feed):
            files = warehouse.inputs.files(feed).withColumn("job", lit(job))
            progress = (
                warehouse["loaded_files"]
                .groupBy(files.columns)
                .agg(
                    bool_or(isnull("market_id")).alias("is_done"),
                    collect_set("market_id").alias("markets_done"),
                )
            )
            due = files.join(progress, files.columns, "left").where(
                "is_done IS NOT TRUE"
            )
            self._files = due.collect()

    @cached_property
    def markets(self) -> set[str]:
        """The markets that have rows among the arrivals."""
        named = self._read(self._files).select("market_id").dropna().distinct()
        return {row.market_id for row in named.collect()}

    def has_rows_of(self, markets: Collection[str]) -> bool:
        if self._files is None:
            return not self.markets.isdisjoint(markets)
        return any(self._waiting(file).intersection(markets) for file in self._files)

    def peek(self, markets: Collection[str]) -> DataFrame:
        """The due rows of some markets, for a job that will not load all of them."""
        files = self._files and [
            f for f in self._files if self._waiting(f).intersection(markets)
        ]
        return self._read(files).where(col("market_id").isin(list(markets)))

    def take(self, markets: Collection[str] | None = None) -> DataFrame:
        """The due rows of some markets or of all, which from now on count as loaded.

        Call this in the ``atomic`` block that stores the rows, so that it holds only on success.
        """
        records = []
        for file in self._files or ():
            is_done = markets is None or self._waiting(file).issubset(markets)
            taken = [None] if is_done else self._waiting(file).intersection(markets)
            records += [file.asDict() | {"market_id": market} for market in taken]
        if records:
            self._warehouse.append_records("loaded_files", records)
        return self._read(self._files) if markets is None else self.peek(markets)

    def _waiting(self, file: Row) -> set[str]:
        return self.markets.difference(file.markets_done or ())

    def _read(self, files: list[Row] | None) -> DataFrame:
        if files is None:
            return self._warehouse[self._feed]
        if not files:
            return self._warehouse.read_folders(self._feed, [])
        return self._warehouse.inputs.read_files(
            self._feed, [file.path for file in files]
        )


def ingest_new_rows(warehouse: Warehouse, feed: str, job: str) -> DataFrame:
    """The rows of all markets in the files that ``job`` has not loaded; see ``Arrivals.take``."""
    return PendingFiles(warehouse, feed, job).take()
