"""Streaming queries over search responses and search snapshots."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_distinct, window
from pyspark.sql.streaming import StreamingQuery

from rental_lake.functions.numbers import null_if_not_positive
from rental_lake.operators.merge import get_new_rows, upsert_replace
from rental_lake.plans.discover import load_searches
from rental_lake.session import run_concurrently
from rental_lake.sources.scratch import materialize
from rental_lake.sources.tables import SEARCH_RESULT_COLUMNS, TABLES
from rental_lake.sources.warehouse import Warehouse
from rental_lake.streaming.files import start_stream

SYNC_PERIOD = "6 hours"

_SNAPSHOT_KEY = TABLES["search_snapshots"].key


def maintain_listings(
    fetches: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Start the discovery stream, which updates snapshots, listings and listing-market links."""
    searches = fetches.where(col("kind") == "search")
    return start_stream(
        "discover", searches, warehouse, partial(load_searches, warehouse), every
    )


def maintain_price_periods(
    snapshots: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Stream supply and price stats per market and sync period into ``search_price_periods``."""
    period_key = ["market_id", "period_start"]
    price = null_if_not_positive("search_price")

    def assign_periods(df: DataFrame) -> DataFrame:
        start = window("as_of", SYNC_PERIOD)["start"]
        return df.select(*_SNAPSHOT_KEY, "search_price", start.alias("period_start"))

    def process_batch(batch: DataFrame) -> None:
        batch = materialize(assign_periods(batch))
        history_df = warehouse.read(
            "streamed_prices", warehouse.partitions_of("streamed_prices", batch)
        )
        existing_df = assign_periods(history_df).join(
            batch.select(*period_key).distinct(), period_key, "left_semi"
        )
        new_df = get_new_rows(existing_df, batch, _SNAPSHOT_KEY)
        stats_df = (
            existing_df.unionByName(new_df)
            .groupBy(*period_key)
            .agg(
                count("*").alias("snapshots"),
                count_distinct("room_id").alias("rooms"),
                count(price).alias("priced"),
                avg(price).alias("mean_price"),
                F.min(price).alias("min_price"),
                F.max(price).alias("max_price"),
            )
        )
        run_concurrently(
            warehouse.spark,
            lambda: warehouse.append("streamed_prices", new_df),
            lambda: warehouse.merge(
                "search_price_periods", materialize(stats_df), upsert_replace
            ),
        )

    return start_stream(
        "search_price_periods", snapshots, warehouse, process_batch, every
    )


def listing_activity(warehouse: Warehouse) -> DataFrame:
    """Return each discovered listing with its market and snapshot counts."""
    listings = warehouse["listings"].select(
        "room_id", *SEARCH_RESULT_COLUMNS, "first_seen", "last_seen"
    )
    count_sources = {
        "market_count": warehouse["listing_markets"].distinct(),
        "snapshot_count": warehouse["search_snapshots"],
    }
    for column, table in count_sources.items():
        counts = table.groupBy("room_id").agg(count("*").alias(column))
        listings = listings.join(counts, "room_id", "left")
    return listings.fillna(0, list(count_sources))
