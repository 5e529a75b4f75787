"""Sync run history, built from start and finish log records."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, timestamp_diff, when

from rental_lake.lake import Lake
from rental_lake.operators.ranking import first_per_key, add_row_numbers
from rental_lake.serving.paging import SortKey, page, to_sort_columns

RUNNING = "running"
OK = "ok"
ERROR = "error"

MAX_RUNS = 500

_NEWEST_FIRST = (SortKey("started_at", descending=True), SortKey("run_id"))


def sync_runs(run_log: DataFrame) -> DataFrame:
    """Return one row per started run with its latest finish record, preferring errors on ties."""
    status = col("status")
    starts = run_log.where(status == RUNNING).select(
        "run_id", col("logged_at").alias("started_at"), "market_id", "stage"
    )
    finishes = first_per_key(
        run_log.where(status.isin(OK, ERROR)),
        ["run_id"],
        [desc("logged_at"), status != ERROR],
    ).select(
        "run_id", col("logged_at").alias("finished_at"), status, "rows_written", "error"
    )
    duration_micros = timestamp_diff("MICROSECOND", "started_at", "finished_at")
    return (
        starts.distinct()
        .join(finishes, "run_id", "left")
        .select(
            "run_id",
            "started_at",
            "finished_at",
            "market_id",
            "stage",
            coalesce(status, lit(RUNNING)).alias("status"),
            when(status.isNull(), 0)
            .otherwise(col("rows_written"))
            .alias("rows_written"),
            "error",
            (duration_micros / 1e6).alias("duration_seconds"),
        )
    )


def rank_runs(lake: Lake) -> DataFrame:
    """Return all runs with a ``recency_rank``, starting from the most recent."""
    runs = sync_runs(lake["sync_run_log"])
    return add_row_numbers(runs, [], to_sort_columns(_NEWEST_FIRST), "recency_rank")


def recent_runs(lake: Lake, limit: int = 50, after: str = "") -> DataFrame:
    """Return a page of runs, newest first, continuing from the ``after`` cursor if given."""
    return page(
        sync_runs(lake["sync_run_log"]), _NEWEST_FIRST, limit, MAX_RUNS, after=after
    )
