"""The compaction job: merge files and drop superseded rows without changing table contents.

Loads are append-only, so run this periodically, such as nightly. It rewrites only the partitions
written to since the last compaction, leaving other partitions and the input data untouched.
A day of observations written by a single load is already compact and is also skipped.
"""

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import functions as F
from pyspark.sql.functions import zeroifnull

from rental_lake.session import run_concurrently
from rental_lake.sources.swap import COMPACTED, label_of, new_folder, partition_of
from rental_lake.sources.tables import TABLES
from rental_lake.sources.warehouse import Warehouse

_MAX_CONCURRENT_TABLES = 8


@dataclass(frozen=True)
class CompactionResult:
    table: str
    files_before: int
    bytes_before: int
    files_after: int
    bytes_after: int


def compact(
    warehouse: Warehouse, tables: Sequence[str] | None = None
) -> list[CompactionResult]:
    """Compact the given tables, or all that were written to, and report their sizes.

    Each table is committed separately, so an interruption loses only in-progress work and changes
    no data. If a load modifies a table concurrently, its write is kept and the error is raised.
    """
    names = (
        [name for name in TABLES if warehouse.folders(name)]
        if tables is None
        else tables
    )
    if unknown := sorted(set(names) - TABLES.keys()):
        raise ValueError(f"Unknown tables: {', '.join(unknown)}")
    jobs = [
        partial(_compact_table, warehouse.fed({}), name)
        for name in dict.fromkeys(names)
    ]
    return run_concurrently(warehouse.spark, *jobs, at_once=_MAX_CONCURRENT_TABLES)


def _compact_table(warehouse: Warehouse, name: str) -> CompactionResult:
    with warehouse.atomic():
        size_before = _size(warehouse, name)
        partitions = _find_partitions_to_compact(warehouse.folders(name))
        if not partitions:
            return CompactionResult(name, *size_before, *size_before)
        old_folders = warehouse.folders(name, partitions)
        # Keep the current version so that downstream tables do not appear stale.
        folder = new_folder(warehouse.version(name), COMPACTED)
        new_folders = warehouse.write(
            name, warehouse.read_folders(name, old_folders), folder=folder, regroup=True
        )
        warehouse.swap(name, old_folders, new_folders)
        return CompactionResult(name, *size_before, *_size(warehouse, name))


def _find_partitions_to_compact(folders: Sequence[str]) -> set[str]:
    write_counts = Counter(map(partition_of, folders))
    uncompacted = {
        partition_of(folder) for folder in folders if label_of(folder) != COMPACTED
    }
    return uncompacted | {
        partition for partition, count in write_counts.items() if count > 1
    }


def _size(warehouse: Warehouse, name: str) -> tuple[int, int]:
    """Return a table's file count and total bytes without opening any files."""
    paths = [
        f"{warehouse.root.uri}/{name}/{folder}" for folder in warehouse.folders(name)
    ]
    if not paths:
        return 0, 0
    files = warehouse.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    return files.agg(F.count("*"), zeroifnull(F.sum("length"))).first()
