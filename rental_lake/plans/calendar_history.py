"""The daily history job: load the calendar feed and permanently record availability changes.

Elsewhere only each day's latest scrape is used. This job also keeps a ledger of the changes (flips)
detected in any scrape, so a booking seen in the morning is not lost if the evening's scrape covers
fewer nights or shows the night as available again.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, lit, zeroifnull

from rental_lake.clock import days_after
from rental_lake.occupancy import store
from rental_lake.occupancy.bitmaps import block_id_col, pack_bitmaps
from rental_lake.occupancy.history import first_seen_bitmap
from rental_lake.plans.stages import StageResult, run_stage
from rental_lake.session import run_concurrently
from rental_lake.sources.deliveries import ingest_new_rows
from rental_lake.sources.scratch import materialize
from rental_lake.sources.warehouse import Warehouse


def load_calendar_days(
    warehouse: Warehouse,
    as_of: date,
    first_day: date | None = None,
    last_day: date | None = None,
) -> StageResult:
    """Load the scrapes from ``first_day`` through ``last_day``, as if loaded sequentially.

    Without a date range, the job incrementally loads all unprocessed feed files, regardless of
    their dates. Days may arrive out of order, and reloading a day is idempotent.
    """
    if first_day and last_day and first_day > last_day:
        raise ValueError(f"The range of days is reversed: {first_day} to {last_day}")

    def read_scrapes() -> DataFrame:
        if not (first_day or last_day):
            return ingest_new_rows(warehouse, "calendar_scrapes", "calendar_history")
        df = warehouse["calendar_scrapes"]
        scraped_at = col("scraped_at")
        if first_day:
            df = df.where(scraped_at >= lit(first_day))
        return df.where(scraped_at < lit(days_after(last_day, 1))) if last_day else df

    def update_history(scrapes: DataFrame) -> None:
        blocks = store.merge_history(
            warehouse, scrapes, as_of, [store.LEDGER_TABLE, store.NIGHT_HISTORY_TABLE]
        )
        if "calendar_block_counts" not in warehouse:
            blocks = None
        warehouse.replace(
            "calendar_block_counts", _compute_block_counts(warehouse, blocks), blocks
        )
        warehouse.replace("calendar_load_counts", _compute_daily_counts(warehouse))

    def run_job() -> int:
        scrapes = materialize(pack_bitmaps(read_scrapes(), "price"))
        run_concurrently(
            warehouse.spark,
            lambda: store.merge_observations(warehouse, scrapes),
            lambda: update_history(scrapes),
        )
        load_counts = warehouse["calendar_load_counts"].join(
            scrapes.select("as_of").distinct(), "as_of"
        )
        return load_counts.agg(zeroifnull(F.sum("observations"))).first()[0]

    return run_stage(warehouse, "calendar_history", run_job)


def _compute_block_counts(warehouse: Warehouse, blocks: list[int] | None) -> DataFrame:
    """Compute daily counts per block of nights, so a run only recomputes the affected blocks."""
    ledger = warehouse.read(store.LEDGER_TABLE, blocks)
    changes = ledger.groupBy(
        block_id_col("night").alias("block"), col("detected_on").alias("as_of")
    )
    return (
        warehouse.read("daily_bitmaps", blocks)
        .withColumn("new", bit_count(first_seen_bitmap("seen")))
        .groupBy("block", "as_of")
        .agg(
            F.sum(bit_count("seen")).alias("observations"),
            F.sum("new").alias("new_nights"),
        )
        .join(changes.agg(count("*").alias("flips")), ["block", "as_of"], "full")
        .fillna(0)
    )


def _compute_daily_counts(warehouse: Warehouse) -> DataFrame:
    """Return per-day counts of observations, availability changes and cumulative known nights."""
    sums = [
        F.sum(column).alias(column)
        for column in ("observations", "flips", "new_nights")
    ]
    daily_counts = warehouse["calendar_block_counts"].groupBy("as_of").agg(*sums)
    return daily_counts.withColumn(
        "history_rows", F.sum("new_nights").over(Window.orderBy("as_of"))
    )
