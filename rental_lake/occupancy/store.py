"""Incrementally update the warehouse's calendar tables from batches of packed scrapes.

Every merge keeps the latest scrape and combines the parts of a split scrape, so merges are
idempotent and independent of batch order and boundaries. A batch reads only the affected
partitions, and appends a new version of only its own rooms, room-days and blocks of nights.
"""

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, zeroifnull

from rental_lake.clock import days_before
from rental_lake.occupancy import bitmaps, history
from rental_lake.operators.merge import insert_missing
from rental_lake.session import run_concurrently
from rental_lake.sources.scratch import materialize
from rental_lake.sources.swap import COMPACTED
from rental_lake.sources.warehouse import Warehouse, cluster_for_write

BITMAPS_TABLE = "daily_bitmaps"
FLIPS_TABLE = "occupancy_flips"
LEDGER_TABLE = "flip_ledger"
NIGHT_HISTORY_TABLE = "night_history"

_CLOSINGS_TABLE = "daily_closings"
_ROOM_DAY_KEY = ["room_id", "as_of"]
_TIMELINE_KEY = ["room_id", "block"]

# A task that writes many days sorts its unpacked observations, at about 200 bytes each.
_NIGHTS_PER_TASK = 2_000_000


@dataclass(frozen=True)
class AffectedTimelines:
    """The (room, block) pairs whose history may have changed, and their blocks. None means all."""

    timelines: DataFrame | None = None
    blocks: list[int] | None = None

    def read(self, warehouse: Warehouse, name: str) -> DataFrame:
        rows = warehouse.read(name, self.blocks)
        if self.timelines is None:
            return rows
        if "block" not in rows.columns:
            rows = rows.withColumn("block", bitmaps.block_id_col("night"))
        return rows.join(self.timelines, _TIMELINE_KEY, "left_semi")

    def replace(
        self,
        warehouse: Warehouse,
        name: str,
        rows: DataFrame,
        filled: DataFrame | None = None,
    ) -> None:
        if self.timelines is None:
            warehouse.replace(name, rows)
        else:
            warehouse.replace_groups(name, rows, self.timelines, filled=filled)


def load_scrapes(warehouse: Warehouse, scrapes: DataFrame, today: date) -> None:
    """Atomically merge scrapes, packed with price and currency, into all calendar tables."""
    with warehouse.atomic():
        run_concurrently(
            warehouse.spark,
            lambda: merge_observations(warehouse, scrapes),
            lambda: merge_calendars(warehouse, scrapes),
            lambda: merge_history(
                warehouse, scrapes, today, [FLIPS_TABLE, NIGHT_HISTORY_TABLE]
            ),
        )


def merge_calendars(warehouse: Warehouse, scrapes: DataFrame) -> None:
    """Replace all stored nights of each room that has a newer scrape in the batch."""
    with warehouse.atomic():
        combined = _union_with_stored(
            warehouse, "calendars", scrapes, ["room_id"], ["price", "currency"]
        )
        latest = bitmaps.repack_bitmaps(
            bitmaps.get_latest_per_room(combined), "price", "currency"
        )
        warehouse.replace_groups("calendars", bitmaps.unpack_bitmaps(latest))


def merge_observations(warehouse: Warehouse, scrapes: DataFrame) -> None:
    """Replace the observations of each room-day in the batch, leaving all others unchanged."""
    with warehouse.atomic():
        combined = _union_with_stored(
            warehouse, "calendar_observations", scrapes, _ROOM_DAY_KEY, ["price"]
        )
        (night_count,) = scrapes.agg(zeroifnull(F.sum(bit_count("seen")))).first()
        observations = bitmaps.unpack_bitmaps(
            _prepare_daily_observations(combined, night_count)
        )
        warehouse.replace_groups("calendar_observations", observations, label=COMPACTED)


def merge_history(
    warehouse: Warehouse, scrapes: DataFrame, today: date, tables: Collection[str]
) -> list[int] | None:
    """Update the packed observations and recompute the affected timelines in ``tables``.

    A late-arriving scrape can therefore add, move or retract a flip. The ledger records flips from
    every scrape, not just each day's latest, so only a late-arriving scrape for an earlier day can
    change its entries.

    Returns the ids of the affected blocks, or None if all are affected.
    """

    def refresh_table(name: str) -> None:
        scope = affected if name in warehouse else AffectedTimelines()
        daily = scope.read(warehouse, BITMAPS_TABLE)
        if name == FLIPS_TABLE:
            scope.replace(warehouse, FLIPS_TABLE, history.flips(daily))
        else:
            write_night_history(warehouse, daily, scope, today)

    with warehouse.atomic():
        affected = _merge_bitmaps(warehouse, scrapes)
        if LEDGER_TABLE in tables:
            warehouse.append_missing(_CLOSINGS_TABLE, history.closed_nights(scrapes))
            daily, closings = (
                affected.read(warehouse, name)
                for name in (BITMAPS_TABLE, _CLOSINGS_TABLE)
            )
            affected.replace(
                warehouse,
                LEDGER_TABLE,
                history.detect_flips_in_any_scrape(daily, closings),
            )
        run_concurrently(
            warehouse.spark,
            *build_derived_refresh_actions(warehouse, tables, refresh_table),
        )
    return affected.blocks


def build_derived_refresh_actions(
    warehouse: Warehouse, tables: Collection[str], refresh_table: Callable[[str], None]
) -> list[Callable[[], None]]:
    """Build refresh actions for flips and night history, each if requested or already stored."""
    derived_tables = [
        name
        for name in (FLIPS_TABLE, NIGHT_HISTORY_TABLE)
        if name in tables or name in warehouse
    ]
    return [partial(refresh_table, name) for name in derived_tables]


def record_scraped_blocks(warehouse: Warehouse, packed: DataFrame) -> None:
    """Record the blocks scraped each day, so late-arriving scrapes can prune partitions."""
    warehouse.merge("observed_blocks", packed.select("as_of", "block"), insert_missing)


def write_night_history(
    warehouse: Warehouse, daily: DataFrame, affected: AffectedTimelines, today: date
) -> None:
    """Write the night history of the affected timelines from all their ``daily`` bitmaps."""
    refresh_night_statuses(warehouse, today)
    observed_history = history.night_history(daily, today)
    merged_history = history.with_recorded_flips(
        observed_history, affected.read(warehouse, LEDGER_TABLE), today
    )
    affected.replace(
        warehouse,
        NIGHT_HISTORY_TABLE,
        merged_history,
        daily.select(_TIMELINE_KEY).distinct(),
    )


def refresh_night_statuses(warehouse: Warehouse, today: date) -> None:
    """Update the status of nights that are now in the past, even if they have no new scrapes.

    The last refresh date is stored as a watermark. Only blocks with nights since that date are
    read, so later batches on the same day read none.
    """
    with warehouse.atomic():
        (last_refreshed_on,) = warehouse["night_ageing"].first() or (None,)
        if last_refreshed_on == today:
            return
        if NIGHT_HISTORY_TABLE in warehouse and (
            last_refreshed_on is None or last_refreshed_on < today
        ):
            last_block = bitmaps.get_block_id(days_before(today, 1))
            blocks = last_refreshed_on and range(
                bitmaps.get_block_id(last_refreshed_on), last_block + 1
            )
            stale_history = warehouse.read(NIGHT_HISTORY_TABLE, blocks)
            refreshed_history = stale_history.withColumn(
                "status", history.night_status(today)
            )
            warehouse.replace(NIGHT_HISTORY_TABLE, refreshed_history, blocks)
        warehouse.replace_records("night_ageing", [{"aged_on": today}])


def _prepare_daily_observations(packed: DataFrame, nights: int) -> DataFrame:
    """Select each day's latest scrapes and cluster them for writing.

    Clustering before unpacking shuffles a ninth of the rows. Spark would size tasks by the packed
    bytes, so a large batch is repartitioned based on its night count, ``nights``. Each partition
    holds whole room-days, so selecting their latest scrapes needs no further shuffle.
    """

    def get_latest_scrapes(rows: DataFrame) -> DataFrame:
        return bitmaps.repack_bitmaps(bitmaps.get_latest_per_day(rows), "price")

    if nights <= _NIGHTS_PER_TASK:
        return cluster_for_write(get_latest_scrapes(packed), "as_of", _TIMELINE_KEY)
    parallelism = packed.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(ceil(nights / _NIGHTS_PER_TASK), parallelism)
    partitioned = packed.repartitionByRange(num_partitions, "as_of", "room_id")
    return get_latest_scrapes(partitioned).sortWithinPartitions("as_of", *_TIMELINE_KEY)


def _merge_bitmaps(warehouse: Warehouse, scrapes: DataFrame) -> AffectedTimelines:
    affected, replaced_keys, combined = AffectedTimelines(), None, scrapes
    if BITMAPS_TABLE in warehouse:
        # A new scrape also retracts the superseded scrape's observations in other blocks.
        scraped_blocks = warehouse["observed_blocks"].join(
            scrapes, "as_of", "left_semi"
        )
        stored = warehouse.read(
            BITMAPS_TABLE, warehouse.partitions_of(BITMAPS_TABLE, scraped_blocks)
        )
        stored = stored.join(scrapes, _ROOM_DAY_KEY, "left_semi")
        combined = materialize(stored.unionByName(bitmaps.repack_bitmaps(scrapes)))
        replaced_keys = combined.select(*_TIMELINE_KEY, "as_of").distinct()
        affected = AffectedTimelines(
            combined.select(_TIMELINE_KEY).distinct(),
            warehouse.partitions_of(BITMAPS_TABLE, combined),
        )
    daily = bitmaps.repack_bitmaps(bitmaps.get_latest_per_day(combined))
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_groups(BITMAPS_TABLE, daily, replaced_keys),
        lambda: record_scraped_blocks(warehouse, scrapes),
    )
    return affected


def _union_with_stored(
    warehouse: Warehouse,
    name: str,
    scrapes: DataFrame,
    group: list[str],
    extra_columns: Sequence[str],
) -> DataFrame:
    """Union the incoming bitmaps with the stored bitmaps of each group in the batch."""
    stored = bitmaps.pack_bitmaps(
        warehouse.read_matching(name, scrapes, group), *extra_columns
    )
    return stored.unionByName(scrapes, allowMissingColumns=True)
