"""Investment metrics: rental revenue compared with property prices and long-term rents."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from rental_lake.functions.numbers import null_if_not_positive
from rental_lake.lake import Lake
from rental_lake.metrics.revenue import REVENUE_COLUMNS
from rental_lake.metrics.segments import kpi_by_bedrooms
from rental_lake.operators.merge import insert_missing
from rental_lake.operators.ranking import first_per_key
from rental_lake.sources.config import build_default_costs

# Bedroom count of the benchmark property used to compare markets.
BENCHMARK_BEDROOMS = 2


def compute_two_bedroom_investment(lake: Lake) -> DataFrame:
    """Compare two-bedroom rental revenue with purchase price and long-term rent per active market."""
    is_benchmark = col("bedrooms") == BENCHMARK_BEDROOMS

    def get_latest_amounts(feed: str, amount_col: str, source_col: str) -> DataFrame:
        records = _newest(lake.property_records(feed).where(is_benchmark), "market_id")
        return records.select("market_id", "amount", "source").toDF(
            "market_id", amount_col, source_col
        )

    prices = get_latest_amounts(
        "price_comp", "property_price_2bd", "property_price_source"
    )
    rents = get_latest_amounts("rent", "ltr_rent_mo_2bd", "ltr_source")
    return (
        lake["markets"]
        .where("active")
        .join(_get_bedroom_kpis(lake).where(is_benchmark), "market_id", "left")
        .join(prices, "market_id", "left")
        .join(rents, "market_id", "left")
        .select(
            "market_id",
            "name",
            "regulation",
            "listing_count",
            *REVENUE_COLUMNS,
            "property_price_2bd",
            (col("revenue_year") / null_if_not_positive("property_price_2bd")).alias(
                "gross_yield"
            ),
            "ltr_rent_mo_2bd",
            (col("revenue_mo") - col("ltr_rent_mo_2bd")).alias("rent_gap_mo"),
            "property_price_source",
            "ltr_source",
        )
    )


def get_properties_for_sale(lake: Lake) -> DataFrame:
    """Return all sale offers in configured markets, with annual market revenue for two-bedroom ones."""
    market_names = lake["markets"].select("market_id", col("name").alias("market_name"))
    revenue = _get_bedroom_kpis(lake).where(col("bedrooms") == BENCHMARK_BEDROOMS)
    return (
        lake.property_records("sale")
        .join(market_names, "market_id")
        .join(revenue, ["market_id", "bedrooms"], "left")
        .select(
            "market_id",
            "listing_ext_id",
            "as_of",
            "bedrooms",
            col("amount").alias("asking_price"),
            "url",
            "source",
            "market_name",
            col("revenue_year").alias("est_revenue_year_2bd"),
        )
    )


def sale_net_yields(lake: Lake) -> DataFrame:
    """Return each property's latest sale offer with its rental yield net of market operating costs."""
    costs = build_default_costs(lake["markets"])
    if "operating_costs" in lake:
        costs = insert_missing(lake["operating_costs"], costs, ["market_id"])
    net_revenue_share = 1 - col("platform_fee_pct") - col("maintenance_pct")
    net_revenue = col("revenue_year") * net_revenue_share - 12 * (
        col("cleaning_mo") + col("utilities_mo")
    )
    return (
        _newest(lake.property_records("sale"), "market_id", "listing_ext_id")
        .join(costs, "market_id")
        .join(_get_bedroom_kpis(lake), ["market_id", "bedrooms"], "left")
        .select(
            "market_id",
            "listing_ext_id",
            "bedrooms",
            col("amount").alias("asking_price"),
            "revenue_year",
            net_revenue.alias("net_revenue_year"),
            (net_revenue / null_if_not_positive("amount")).alias("net_yield"),
        )
    )


def _newest(df: DataFrame, *keys: str) -> DataFrame:
    return first_per_key(df, keys, [desc("as_of")])


def _get_bedroom_kpis(lake: Lake) -> DataFrame:
    if "kpi_by_bedrooms" in lake:
        return _newest(lake["kpi_by_bedrooms"], "market_id", "bedrooms").drop("as_of")
    return kpi_by_bedrooms(lake).drop("as_of")
