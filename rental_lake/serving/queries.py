"""Entry points that build the front end's views from an input directory."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, when

from rental_lake.clock import DEFAULT_AS_OF, QUARTER_DAYS, days_before
from rental_lake.lake import Lake
from rental_lake.metrics.demand import FORWARD_HORIZONS
from rental_lake.occupancy.history import NIGHT_FACT_COLUMNS
from rental_lake.plans import kpis
from rental_lake.serving import listings, markets, url_search, views
from rental_lake.serving.listings import ListingSearch
from rental_lake.sources.warehouse import Warehouse

QUARTER_START = days_before(DEFAULT_AS_OF, QUARTER_DAYS - 1)


def listing_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's attributes and most recent search price."""
    return listings.listing_cards(Lake.open(spark, data_dir))


def market_listing_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's listings, newest first, in stable pages of 100."""
    return listings.paginate_market_listings(Lake.open(spark, data_dir))


def search_url_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each crawl's coverage of the stored listings that match its search URL."""
    return url_search.crawl_coverage(Lake.open(spark, data_dir))


def comp_set_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each competitor set with the current attributes of its members."""
    return listings.comp_set_metrics(Lake.open(spark, data_dir))


def calendar_forward_90d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each room's availability and price for the next 90 nights."""
    return listings.forward_calendars(Lake.open(spark, data_dir))


def tracked_listing_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the resolved nights and current calendar of each user-tracked listing."""
    return listings.tracked_listing_nights(Lake.open(spark, data_dir))


def occupancy_history_by_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join resolved nights to each room's markets. ``market_id`` is null for unmatched rooms."""
    lake = Lake.open(spark, data_dir)
    listing_markets = lake["listing_markets"]
    nights = lake.joined_night_history(
        lambda df: df.join(listing_markets, "room_id", "left")
    )
    return nights.select("room_id", "night", "market_id", *NIGHT_FACT_COLUMNS)


def market_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active markets ranked by name, each with its demand events."""
    return markets.market_directory(Lake.open(spark, data_dir))


def top_hosts_per_market(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 hosts per market by live listing count, without ranking all hosts."""
    return markets.top_hosts(Lake.open(spark, data_dir))


def market_kpis_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily KPIs and scores, then return the leaderboard from the stored tables."""
    warehouse = Warehouse.temporary(spark, data_dir)
    kpis.write_headline_kpis(warehouse, Lake(warehouse))
    return markets.leaderboard(Lake(warehouse))


def latest_segment_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write 90 days of segment facts and register the latest row per segment as a view."""
    warehouse = Warehouse.temporary(spark, data_dir)
    kpis.write_segment_facts(warehouse, QUARTER_START, DEFAULT_AS_OF)
    latest_facts = markets.latest(Lake(warehouse), "segment_facts")
    latest_facts.createOrReplaceTempView("latest_segment_facts")
    return latest_facts


def amenity_premium_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = QUARTER_START,
    end_date: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write daily amenity premiums, register the latest as a view, and rank all by date and lift."""
    warehouse = Warehouse.temporary(spark, data_dir)
    kpis.write_history(warehouse, "amenity_premiums", start_date, end_date)
    lake = Lake(warehouse, end_date)
    markets.latest(lake, "amenity_premiums").createOrReplaceTempView(
        "latest_amenity_premiums"
    )
    rank = _row_number_in_market(
        desc("as_of"), F.round("adr_lift", 9).desc(), "amenity"
    )
    metric_columns = "listings_with", "adr_with", "adr_without", "adr_lift"
    return lake["amenity_premiums"].select(
        "market_id", "as_of", "amenity", rank.alias("list_order"), *metric_columns
    )


def supply_demand_history(
    spark: SparkSession,
    data_dir: str,
    start_date: date = QUARTER_START,
    end_date: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Write daily forward demand and new-listing counts, and rank each market's rows by recency."""
    warehouse = Warehouse.temporary(spark, data_dir)
    for table in ("market_forward", "listing_velocity"):
        kpis.write_history(warehouse, table, start_date, end_date)
    lake = Lake(warehouse, end_date)
    join_keys = ["market_id", "as_of"]
    markets.latest(lake, "listing_velocity").createOrReplaceTempView(
        "latest_listing_velocity"
    )
    forward_demand = lake["market_forward"].withColumnRenamed(
        "listing_nights", "nights"
    )
    pivoted_demand = forward_demand.groupBy(join_keys).agg(
        *(
            F.max(when(col("horizon_days") == days, col(metric))).alias(
                f"{metric}_{days}d"
            )
            for days in FORWARD_HORIZONS
            for metric in ("nights", "blocked_pct", "available_pct")
        )
    )
    joined = pivoted_demand.join(lake["listing_velocity"], join_keys)
    rank = _row_number_in_market(desc("as_of")).alias("recency_rank")
    return joined.select(*join_keys, rank, *joined.drop(*join_keys).columns)


def stored_seasonality(
    spark: SparkSession,
    data_dir: str,
    start_date: date = QUARTER_START,
    end_date: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill and return the seasonality table, including months no longer in the calendars."""
    warehouse = Warehouse.temporary(spark, data_dir)
    kpis.write_seasonality_history(warehouse, start_date, end_date)
    month_order = _row_number_in_market("year_month").alias("month_order")
    return warehouse["market_seasonality"].select(
        "market_id",
        "year_month",
        month_order,
        "as_of",
        "occupancy_est",
        "adr",
        "listing_nights",
    )


def _row_number_in_market(*sort_columns: Column | str) -> Column:
    """Number each market's daily or monthly rows. The date range bounds the partition size."""
    return row_number().over(Window.partitionBy("market_id").orderBy(*sort_columns))
