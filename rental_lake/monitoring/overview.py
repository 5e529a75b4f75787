"""Summary metrics for the dashboard."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    count_if,
    desc,
    lit,
    row_number,
    zeroifnull,
)

from rental_lake.lake import Lake
from rental_lake.metrics.supply import active_listings
from rental_lake.monitoring.runs import recent_runs
from rental_lake.occupancy.bitmaps import get_latest_per_room

TOP_MARKETS = 10

_OUTPUT_COLUMNS = ("section", "item", "item_rank", "quantity", "detail")


def table_sizes(lake: Lake) -> DataFrame:
    """Count markets, listings and calendar nights, as rows of ``item`` and ``quantity``."""

    def aggregate_counts(df: DataFrame, **counts: Column) -> DataFrame:
        totals = df.agg(
            *(zeroifnull(count).alias(item) for item, count in counts.items())
        )
        return totals.unpivot([], list(counts), "item", "quantity")

    daily = lake.daily_bitmaps
    night_count = F.sum(bit_count("seen"))
    ever_seen = daily.groupBy("room_id", "block").agg(bit_or("seen").alias("seen"))
    sizes = [
        aggregate_counts(
            lake["markets"], markets=F.count("*"), active_markets=count_if("active")
        ),
        aggregate_counts(
            lake["listings"],
            listings=F.count("*"),
            details=F.count("details_scraped_at"),
        ),
        aggregate_counts(get_latest_per_room(daily), calendars=night_count),
        aggregate_counts(daily, observations=night_count),
        aggregate_counts(ever_seen, night_history=night_count),
    ]
    return reduce(DataFrame.union, sizes)


def warehouse_overview(lake: Lake) -> DataFrame:
    """Return table sizes, the largest active markets and the last sync run in long format."""
    sort_order = [desc("active_listings_live"), "name", "market_id"]
    top_markets = (
        lake["markets"]
        .where("active")
        .join(active_listings(lake), "market_id")
        .orderBy(*sort_order)
        .limit(TOP_MARKETS)
        .withColumn("rank", row_number().over(Window.orderBy(*sort_order)))
    )
    last_run = recent_runs(lake, limit=1)
    sections = [
        table_sizes(lake).select(
            lit("counts"), "item", lit(None), "quantity", lit(None)
        ),
        top_markets.select(
            lit("top_markets"), "market_id", "rank", "active_listings_live", "name"
        ),
        last_run.select(lit("last_sync"), "run_id", lit(1), "rows_written", "status"),
    ]
    return reduce(
        DataFrame.union, (section.toDF(*_OUTPUT_COLUMNS) for section in sections)
    )
