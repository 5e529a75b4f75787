"""Spark session setup and concurrent execution of independent Spark actions."""

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Recording the Python call site of every column makes building a large plan slow.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A sync compiles several hundred stages, and a stream repeats its stages in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}

_DEFAULT_SETTINGS = {
    # JSON allows duplicate object keys, but Spark's parser rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A night takes about one byte in Parquet, and a task holds bitmaps for every night it scans.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Night rows and bitmaps expand to 10-20 times their shuffle size during a sort or join.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Write a task's few partitions concurrently to avoid sorting and spilling unpacked night rows.
    "spark.sql.maxConcurrentOutputFileWriters": "32",
    # The calendar streams never evict state, so it must stay off the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from ``spark-submit`` unless given."""
    builder = SparkSession.builder.appName("rental_lake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    apply_defaults(spark)
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Apply the default job settings without overriding values already set on the session."""
    for key, value in _DEFAULT_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_once: int | None = None
) -> list[Any]:
    """Run independent actions concurrently and return their results in input order.

    All actions finish before the first exception is raised, so no writes continue in the
    background.
    """
    with ThreadPoolExecutor(max_workers=at_once or max(len(actions), 1)) as pool:
        targets = [inheritable_thread_target(spark)(action) for action in actions]
        futures = [pool.submit(copy_context().run, target) for target in targets]
    return [future.result() for future in futures]
