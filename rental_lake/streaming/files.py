"""Helpers for reading a folder as a stream and applying its micro-batches to the warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rental_lake.sources.scratch import scratch_scope
from rental_lake.sources.swap import ConcurrentWriteError
from rental_lake.sources.tables import TABLES
from rental_lake.sources.warehouse import Warehouse

# Maximum attempts per batch when its writes conflict with those of concurrent jobs.
_MAX_ATTEMPTS = 3


def read_stream(
    spark: SparkSession, table: str, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that arrive in ``folder``, using the table's declared schema."""
    reader = spark.readStream.schema(TABLES[table].ddl).option(
        "recursiveFileLookup", True
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def start_stream(
    name: str,
    df: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that applies each micro-batch atomically.

    ``every`` is the trigger interval, such as "10 minutes". Without it, the query processes the
    available data and stops. The checkpoint is stored in the warehouse under ``name``, so a
    restarted query resumes where it left off.
    """

    def apply_batch_with_retry(batch: DataFrame, _batch_id: int) -> None:
        for attempts_left in reversed(range(_MAX_ATTEMPTS)):
            try:
                with scratch_scope(), warehouse.atomic():
                    apply_batch(batch)
                return
            except ConcurrentWriteError:
                if not attempts_left:
                    raise

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        df.writeStream.foreachBatch(apply_batch_with_retry)
        .option("checkpointLocation", f"{warehouse.root.path}/_streams/{name}")
        .trigger(**trigger)
        .start()
    )
