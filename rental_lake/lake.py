"""Data access layer for reports: input folder or warehouse tables as of a reporting date."""

from collections import ChainMap
from collections.abc import Callable, Iterable
from datetime import date
from functools import cached_property
from typing import Protocol, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from rental_lake.clock import DEFAULT_AS_OF, LIVE_DAYS
from rental_lake.functions.dates import since
from rental_lake.ingest.property_feeds import FEED_TABLES, get_latest_valid_records
from rental_lake.occupancy import bitmaps, history
from rental_lake.occupancy.nights import RoomJoin
from rental_lake.sources.config import expand_events_by_market
from rental_lake.sources.dataset import Dataset
from rental_lake.sources.scratch import materialize
from rental_lake.sources.snapshots import newest_per_room, read_latest_snapshots
from rental_lake.sources.warehouse import Warehouse

CALENDAR_COLUMNS = ("room_id", "night", "available", "price", "currency", "scraped_at")


class TableProvider(Protocol):
    """Table lookup by name: a ``Dataset``, a ``Warehouse`` or a plain dict of DataFrames."""

    def __contains__(self, name: str) -> bool: ...

    def __getitem__(self, name: str) -> DataFrame: ...


class Lake:
    """Provides tables by name and the views shared across reports.

    A view is read from its stored table if one exists and derived from the raw feed otherwise,
    so every report can run against either a raw input folder or a loaded warehouse.
    """

    def __init__(
        self,
        tables: TableProvider,
        as_of: date = DEFAULT_AS_OF,
        rooms: DataFrame | None = None,
    ):
        self.as_of = as_of
        self._tables = tables
        self._rooms = rooms
        self._opened: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, as_of: date = DEFAULT_AS_OF
    ) -> Self:
        return cls(Dataset(spark, data_dir), as_of)

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._tables[name]
        return self._opened[name]

    @property
    def warehouse(self) -> Warehouse | None:
        """The backing warehouse, or None if there is none or tables were overridden or pruned."""
        return self._tables if isinstance(self._tables, Warehouse) else None

    def with_feed_resolved(self) -> Self:
        """Materialize the calendar tables so that a job does not rescan the feed on every action.

        The history is packed without prices and used to find each room's latest scrape. Only that
        scrape is then read with prices.
        """
        materialized, calendars_df = {}, self.calendars
        if "daily_bitmaps" not in self:
            daily_df = materialized["daily_bitmaps"] = materialize(self.daily_bitmaps)
            latest_df = daily_df.groupBy("room_id").agg(
                F.max("scraped_at").alias("scraped_at")
            )
            priced_df = self._packed_feed("price", "currency")
            calendars_df = bitmaps.unpack_bitmaps(
                priced_df.join(latest_df, latest_df.columns, "left_semi")
            )
        if "calendars" not in self:
            materialized["calendars"] = materialize(
                calendars_df.select(*CALENDAR_COLUMNS)
            )
        return self._with(materialized) if materialized else self

    def for_rooms(self, rooms: DataFrame) -> Self:
        """Return a lake whose calendars and latest snapshots are filtered to ``rooms``."""
        return type(self)(self._tables, self.as_of, rooms)

    def on(self, as_of: date) -> Self:
        """Return a lake over the same tables with a different reporting date."""
        return type(self)(self._tables, as_of, self._rooms)

    def with_distinct_links(self) -> Self:
        """Return a lake with deduplicated room-to-market links."""
        return self._with({"listing_markets": self["listing_markets"].distinct()})

    def since(self, start_date: date) -> Self:
        """Prune night history and search snapshot partitions before ``start_date``."""
        block_id = bitmaps.get_block_id(start_date)
        lower_bounds = {"night_history": block_id, "search_snapshots": start_date}
        return self._pruned(
            lower_bounds,
            lambda warehouse, name: warehouse.read_since(name, lower_bounds[name]),
        )

    def around_room(self, room_id: int) -> Self:
        """Prune listings and calendars to the bucket that contains ``room_id``."""

        def read_bucket(warehouse: Warehouse, name: str) -> DataFrame:
            room_df = warehouse.spark.range(1).select(
                lit(room_id).cast("bigint").alias("room_id")
            )
            return warehouse.read(name, warehouse.partitions_of(name, room_df))

        return self._pruned(("listings", "calendars"), read_bucket)

    def for_every_market(self, *metric_dfs: DataFrame) -> DataFrame:
        """Left-join ``metric_dfs`` to the configured markets, leaving missing metrics null."""
        result_df = self["markets"].select("market_id")
        for metric_df in metric_dfs:
            result_df = result_df.join(metric_df, "market_id", "left")
        return result_df

    def in_configured_markets(self, df: DataFrame) -> DataFrame:
        """Filter to rows in configured markets, including inactive ones."""
        return df.join(self["markets"], "market_id", "left_semi")

    def dated(self, df: DataFrame) -> DataFrame:
        """Prepend the reporting date as an ``as_of`` column."""
        return df.select(lit(self.as_of).alias("as_of"), "*")

    def in_markets(self, df: DataFrame) -> DataFrame:
        """Join each row to every market its room is linked to."""
        return df.join(self["listing_markets"], "room_id")

    @cached_property
    def market_events(self) -> DataFrame:
        """One row per demand event and target market."""
        if "market_events" in self:
            return self["market_events"]
        return expand_events_by_market(self["demand_events"], self["markets"])

    @cached_property
    def live_listings(self) -> DataFrame:
        return self["listings"].where(since("last_seen", self.as_of, LIVE_DAYS))

    @cached_property
    def priced_snapshots(self) -> DataFrame:
        return self["search_snapshots"].where(col("search_price") > 0)

    @cached_property
    def newest_snapshots(self) -> DataFrame:
        """The latest snapshot per room across all markets, regardless of price."""
        stored_df = (
            None if self.warehouse is None else read_latest_snapshots(self.warehouse)
        )
        if stored_df is None:
            return newest_per_room(self._stored("search_snapshots"))
        return self._of_rooms(stored_df)

    @cached_property
    def priced_listings(self) -> DataFrame:
        """Every listing with the ``price`` from its latest snapshot."""
        prices_df = self.newest_snapshots.select(
            "room_id", col("search_price").alias("price")
        )
        return self["listings"].join(prices_df, "room_id", "left")

    @cached_property
    def newest_prices(self) -> DataFrame:
        """The latest positive search ``price`` per room."""
        latest_df = newest_per_room(self.priced_snapshots)
        return latest_df.select("room_id", col("search_price").alias("price"))

    @cached_property
    def daily_bitmaps(self) -> DataFrame:
        """Daily observations packed into bitmaps."""
        if "daily_bitmaps" in self:
            return self._stored("daily_bitmaps")
        return bitmaps.get_latest_per_day(self._packed_feed())

    @cached_property
    def priced_daily_bitmaps(self) -> DataFrame:
        """Daily observations packed into bitmaps, with a separate row per price."""
        if "calendar_observations" in self:
            return bitmaps.pack_bitmaps(self._stored("calendar_observations"), "price")
        return bitmaps.get_latest_per_day(self._packed_feed("price"))

    @cached_property
    def calendars(self) -> DataFrame:
        """All nights from each room's latest scrape."""
        if "calendars" in self:
            return self._stored("calendars").select(*CALENDAR_COLUMNS)
        latest_df = bitmaps.get_latest_per_room(self._packed_feed("price", "currency"))
        return bitmaps.unpack_bitmaps(latest_df).select(*CALENDAR_COLUMNS)

    @cached_property
    def availability(self) -> DataFrame:
        """``calendars`` without prices, which is much cheaper to derive."""
        if "calendars" in self:
            nights_df = self._stored("calendars")
        else:
            nights_df = bitmaps.unpack_bitmaps(
                bitmaps.get_latest_per_room(self._packed_feed())
            )
        return nights_df.select("room_id", "night", "available")

    @cached_property
    def night_history(self) -> DataFrame:
        """Every observed night with its status as of the reporting date."""
        if "night_history" in self:
            status = history.night_status(self.as_of)
            return self._stored("night_history").withColumn("status", status)
        return history.night_history(self.daily_bitmaps, self.as_of)

    def joined_night_history(self, join: RoomJoin) -> DataFrame:
        """Apply ``join`` to ``night_history``, before unpacking if the history must be derived."""
        if "night_history" in self:
            return join(self.night_history)
        return history.night_history(self.daily_bitmaps, self.as_of, join)

    @cached_property
    def offered_nights(self) -> DataFrame:
        """Nights that were ever available, with their first available date and booking date."""
        if "night_history" in self:
            nights_df = self._stored("night_history").where(history.was_offered())
            return nights_df.select(
                "room_id", "night", "first_open_on", "became_unavailable_on"
            )
        return history.offered_nights(self.daily_bitmaps)

    def offered_since(self, first_night: date) -> DataFrame:
        """Return offered nights from ``first_night`` without sorting or unpacking older blocks."""
        if "night_history" in self:
            nights_df = self.since(first_night).offered_nights
        else:
            is_recent = col("block") >= bitmaps.get_block_id(first_night)
            nights_df = history.offered_nights(self.daily_bitmaps.where(is_recent))
        return nights_df.where(col("night") >= lit(first_night))

    def property_records(self, feed: str) -> DataFrame:
        """Return the valid records of an external feed, with corrections applied."""
        if FEED_TABLES[feed] in self:
            return self[FEED_TABLES[feed]]
        return get_latest_valid_records(
            self["property_feeds"].where(col("feed") == feed)
        )

    def _with(self, tables: dict[str, DataFrame]) -> Self:
        return type(self)(ChainMap(tables, self._tables), self.as_of, self._rooms)

    def _pruned(
        self, names: Iterable[str], read: Callable[[Warehouse, str], DataFrame]
    ) -> Self:
        if self.warehouse is None:
            return self
        return self._with(
            {name: read(self.warehouse, name) for name in names if name in self}
        )

    def _stored(self, name: str) -> DataFrame:
        return self._of_rooms(self[name])

    def _packed_feed(self, *extra_columns: str) -> DataFrame:
        # Pack before joining to avoid shuffling one row per night. If the rooms table is small
        # enough to broadcast, Spark pushes the join down to the scan automatically.
        return self._of_rooms(
            bitmaps.pack_bitmaps(self["calendar_scrapes"], *extra_columns)
        )

    def _of_rooms(self, df: DataFrame) -> DataFrame:
        return (
            df if self._rooms is None else df.join(self._rooms, "room_id", "left_semi")
        )
