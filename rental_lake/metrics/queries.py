"""Entry points that compute market and listing metrics from an input directory."""

from pyspark.sql import DataFrame, SparkSession

from rental_lake.lake import Lake
from rental_lake.metrics import (
    demand,
    investment,
    listings,
    revenue,
)


def market_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's trailing-year occupancy, falling back to its forward blocked share."""
    return demand.compute_market_occupancy(Lake.open(spark, data_dir))


def market_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's blocked and available shares of the next 30 and 90 nights."""
    return demand.market_forward(Lake.open(spark, data_dir))


def market_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's blocked share and mean rate by calendar month."""
    return demand.market_seasonality(Lake.open(spark, data_dir))


def event_demand_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the occupancy lift of each festival or season in the markets it targets."""
    return demand.event_demand_lift(Lake.open(spark, data_dir))


def market_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nightly, monthly and annual revenue of a typical listing in each market."""
    return revenue.compute_market_revenue(Lake.open(spark, data_dir))


def market_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each market's investor score and its components."""
    lake = Lake.open(spark, data_dir)
    return revenue.market_scores(lake, revenue.compute_market_revenue(lake))


def listing_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's occupancy and revenue over the trailing year."""
    return listings.listing_performance(Lake.open(spark, data_dir))


def comp_set_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tracked listing's rate and occupancy with the rest of its competitor set."""
    return listings.comp_set_benchmark(Lake.open(spark, data_dir))


def invest_two_bedroom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gross yield and rent gap of a two-bedroom rental in each active market."""
    return investment.compute_two_bedroom_investment(Lake.open(spark, data_dir))


def properties_for_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return properties for sale, with the market's estimated revenue for two-bedroom ones."""
    return investment.get_properties_for_sale(Lake.open(spark, data_dir))


def sale_net_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rental yield of every property for sale, net of operating costs."""
    return investment.sale_net_yields(Lake.open(spark, data_dir))
