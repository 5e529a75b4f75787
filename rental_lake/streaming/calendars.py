"""Streams of calendar scrapes. A scrape may be split across batches, duplicated or late."""

from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.streaming import StreamingQuery

from rental_lake.clock import QUARTER_DAYS, utc_today
from rental_lake.functions.dates import in_forward_window
from rental_lake.occupancy import bitmaps, history, store
from rental_lake.session import run_concurrently
from rental_lake.sources.scratch import materialize
from rental_lake.sources.swap import version_of
from rental_lake.sources.tables import TABLES
from rental_lake.sources.warehouse import Warehouse
from rental_lake.streaming.files import read_stream, start_stream
from rental_lake.streaming.timelines import (
    GROUPS_PER_ROOM_BUCKET,
    stream_changed_timelines,
)


def maintain_flips(
    scrapes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``occupancy_flips`` up to date. A late scrape may add, move or retract a flip."""
    stream = _HistoryStream(store.FLIPS_TABLE, warehouse)

    def apply_batch(batch: DataFrame) -> None:
        stream.write(materialize(batch, warehouse.spark), utc_today())

    return start_stream(
        store.FLIPS_TABLE, stream.changes(scrapes), warehouse, apply_batch, every
    )


def maintain_night_history(
    scrapes: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
    as_of: date | None = None,
) -> StreamingQuery:
    """Keep ``night_history`` and ``calendars`` up to date.

    ``as_of`` defaults to the UTC date on which each batch is processed.
    """
    stream = _HistoryStream(store.NIGHT_HISTORY_TABLE, warehouse)

    def apply_batch(batch: DataFrame) -> None:
        batch, is_calendar = materialize(batch, warehouse.spark), col("is_calendar")
        run_concurrently(
            warehouse.spark,
            lambda: stream.write(batch.where(~is_calendar), as_of or utc_today()),
            lambda: store.merge_calendars(warehouse, batch.where(is_calendar)),
        )

    changes = stream.changes(scrapes, with_calendars=True)
    return start_stream(
        store.NIGHT_HISTORY_TABLE, changes, warehouse, apply_batch, every
    )


class _HistoryStream:
    """Synchronizes the state of the stream that maintains ``table`` with the warehouse.

    The stream writes ``daily_bitmaps`` for the batch jobs and never reads back its own writes. Rows
    that other jobs write there, before it starts or while it runs, are loaded into its state
    through a second streaming source.
    """

    def __init__(self, table: str, warehouse: Warehouse):
        self._table, self._warehouse = table, warehouse
        self._inbox = f"_streams/{table}-inbox"

    def changes(self, scrapes: DataFrame, with_calendars: bool = False) -> DataFrame:
        root = self._warehouse.root
        if not root.exists(self._inbox):
            root.create(f"{self._inbox}/_created", b"")
        with self._warehouse.atomic():
            self._note(
                self._hand_over(has_state=root.exists(f"_streams/{self._table}"))
            )
        inbox_bitmaps = read_stream(
            self._warehouse.spark, store.BITMAPS_TABLE, f"{root.path}/{self._inbox}"
        )
        num_groups = GROUPS_PER_ROOM_BUCKET * self._warehouse.room_buckets
        return stream_changed_timelines(
            scrapes, inbox_bitmaps, num_groups, with_calendars
        )

    def write(self, changed_timelines: DataFrame, today: date) -> None:
        """Append new versions of the timelines that a batch has changed."""
        warehouse = self._warehouse
        daily_bitmaps = changed_timelines.where(col("seen") != 0)
        affected = store.AffectedTimelines(
            changed_timelines.select("room_id", "block").distinct()
        )
        if store.LEDGER_TABLE in warehouse:
            blocks = warehouse.partitions_of(store.BITMAPS_TABLE, changed_timelines)
            affected = store.AffectedTimelines(affected.timelines, blocks)

        def refresh_table(name: str) -> None:
            if name == store.FLIPS_TABLE:
                affected.replace(
                    warehouse, name, history.explode_flip_events(daily_bitmaps)
                )
            else:
                store.write_night_history(warehouse, daily_bitmaps, affected, today)

        progress = self._hand_over()
        changed_days = changed_timelines.where("is_changed")
        replaced_groups = changed_days.select(*TABLES[store.BITMAPS_TABLE].group)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_groups(
                store.BITMAPS_TABLE, daily_bitmaps.where("is_changed"), replaced_groups
            ),
            lambda: store.record_scraped_blocks(warehouse, changed_days),
            *store.build_derived_refresh_actions(
                warehouse, [self._table], refresh_table
            ),
        )
        self._note(progress)

    def _hand_over(self, has_state: bool = True) -> dict[str, int]:
        """Copy bitmaps missing from the state to the inbox and return each stream's progress."""
        warehouse = self._warehouse
        progress = dict(self._warehouse["stream_progress"].collect())
        processed_version = progress.get(self._table, 0) if has_state else 0
        if pending_folders := [
            f
            for f in warehouse.folders(store.BITMAPS_TABLE)
            if version_of(f) > processed_version
        ]:
            inbox_path = f"{warehouse.root.path}/{self._inbox}/{uuid4().hex}"
            warehouse.read_folders(store.BITMAPS_TABLE, pending_folders).write.parquet(
                inbox_path
            )
        return progress

    def _note(self, progress: dict[str, int]) -> None:
        progress = progress | {
            self._table: self._warehouse.version(store.BITMAPS_TABLE)
        }
        records = [
            {"stream": name, "known_version": version}
            for name, version in progress.items()
        ]
        self._warehouse.replace_records("stream_progress", records)


def maintain_forward_demand(
    scrapes: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Keep ``forward_demand`` up to date with listed and blocked room counts per market and night.

    The counts are updated incrementally: for each scraped room, the previous calendar's
    contribution is subtracted and the new calendar's is added.
    """

    def apply_batch(batch: DataFrame) -> None:
        batch_bitmaps = materialize(bitmaps.pack_bitmaps(batch))
        rooms = batch_bitmaps.select("room_id").distinct()
        before = warehouse.read_matching("streamed_calendars", rooms, ["room_id"])
        latest_bitmaps = bitmaps.get_latest_per_room(
            before.drop("market_id").unionByName(batch_bitmaps)
        )
        after = materialize(
            bitmaps.repack_bitmaps(latest_bitmaps).join(
                warehouse["listing_markets"], "room_id"
            )
        )
        demand = _apply_demand_delta(warehouse["forward_demand"], before, after)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_groups("streamed_calendars", after, rooms),
            lambda: warehouse.replace("forward_demand", demand),
        )

    return start_stream("forward_demand", scrapes, warehouse, apply_batch, every)


def forward_demand(
    warehouse: Warehouse, as_of: date, days: int = QUARTER_DAYS
) -> DataFrame:
    """Return demand counts for upcoming nights. All nights are stored, so the window can move."""
    return warehouse["forward_demand"].where(in_forward_window("night", as_of, days))


def _apply_demand_delta(
    demand: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    def build_deltas(calendars: DataFrame, sign: int) -> DataFrame:
        return bitmaps.unpack_bitmaps(calendars).select(
            "market_id",
            "night",
            lit(sign).alias("rooms"),
            when(col("available"), 0).otherwise(sign).alias("blocked_rooms"),
        )

    return (
        demand.drop("blocked_pct")
        .unionByName(build_deltas(before, -1))
        .unionByName(build_deltas(after, 1))
        .groupBy("market_id", "night")
        .agg(
            F.sum("rooms").alias("rooms"), F.sum("blocked_rooms").alias("blocked_rooms")
        )
        .where(col("rooms") > 0)
        .withColumn("blocked_pct", col("blocked_rooms") / col("rooms"))
    )
