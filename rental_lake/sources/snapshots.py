"""The latest search snapshot per room, maintained incrementally to avoid ranking the full history.

Snapshots are only inserted or updated by key, never deleted. The latest ones can therefore be
derived from the stored result plus the folders written since, so reads are correct even when the
stored table is stale. The input dataset's snapshots are ranked once, by the first refresh.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc, lit

from rental_lake.operators.ranking import first_per_key
from rental_lake.sources.scratch import materialize, scratch_scope
from rental_lake.sources.warehouse import Warehouse

_HISTORY_TABLE = "search_snapshots"
_LATEST_TABLE = "newest_snapshots"
_PROGRESS_TABLE = "snapshot_progress"


def newest_per_room(snapshots: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Return each room's latest snapshot, breaking ties by lowest market ID, then ``tiebreakers``."""
    return first_per_key(
        snapshots, ["room_id"], [desc("as_of"), "market_id", *tiebreakers]
    )


def read_latest_snapshots(warehouse: Warehouse) -> DataFrame | None:
    """Return the current latest snapshot for each room, or None before the first refresh."""
    processed_version = _get_last_processed_version(warehouse)
    if processed_version is None:
        return None
    if processed_version == warehouse.version(_HISTORY_TABLE):
        return warehouse[_LATEST_TABLE]
    return _merge_latest_snapshots(
        warehouse[_LATEST_TABLE],
        warehouse.read_after(_HISTORY_TABLE, processed_version),
    )


def refresh_latest_snapshots(warehouse: Warehouse) -> None:
    """Upsert each room's latest snapshot from those written since the last refresh."""
    with scratch_scope(), warehouse.atomic():
        processed_version = _get_last_processed_version(warehouse)
        current_version = warehouse.version(_HISTORY_TABLE)
        if processed_version == current_version:
            return
        if processed_version is None:
            warehouse.replace(_LATEST_TABLE, newest_per_room(warehouse[_HISTORY_TABLE]))
        else:
            new_snapshots = materialize(
                newest_per_room(warehouse.read_after(_HISTORY_TABLE, processed_version))
            )
            warehouse.merge(
                _LATEST_TABLE,
                new_snapshots,
                lambda existing, updates, _: _merge_latest_snapshots(existing, updates),
            )
        warehouse.replace_records(_PROGRESS_TABLE, [{"known_version": current_version}])


def _merge_latest_snapshots(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each room's latest snapshot. An update with the same key is a correction and wins."""
    combined = existing.withColumn("is_later", lit(False)).unionByName(
        updates.withColumn("is_later", lit(True))
    )
    return newest_per_room(combined, desc("is_later")).drop("is_later")


def _get_last_processed_version(warehouse: Warehouse) -> int | None:
    return (
        warehouse[_PROGRESS_TABLE].first().known_version
        if warehouse.folders(_PROGRESS_TABLE)
        else None
    )
