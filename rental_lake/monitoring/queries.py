"""Entry points that run health checks on an input directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rental_lake.lake import Lake
from rental_lake.monitoring import overview, quality, runs
from rental_lake.sources.warehouse import Warehouse


def sync_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the ``sync_runs`` table: one row per sync run, ranked newest first.

    The returned ``rows_written`` is cast to a 32-bit integer and is null on overflow. The stored
    table keeps the exact count.
    """
    warehouse = Warehouse.temporary(spark, data_dir)
    warehouse.replace("sync_runs", runs.rank_runs(Lake(warehouse)))
    return warehouse["sync_runs"].withColumn(
        "rows_written", col("rows_written").try_cast("int")
    )


def recent_sync_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 50 most recent sync runs without ranking the full history."""
    return runs.recent_runs(Lake.open(spark, data_dir)).drop("cursor")


def scrape_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the calendar feed's room coverage, duplicates and late arrivals per market and day."""
    return quality.scrape_coverage(Lake.open(spark, data_dir))


def warehouse_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit room-related tables for duplicate keys and orphaned room or market references."""
    return quality.integrity_audit(Lake.open(spark, data_dir))


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return table sizes, the ten largest markets and the last sync run."""
    return overview.warehouse_overview(Lake.open(spark, data_dir))
