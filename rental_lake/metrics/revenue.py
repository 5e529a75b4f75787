"""Market revenue estimates and investor scores."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, lit, when, zeroifnull

from rental_lake.clock import MONTH_DAYS, YEAR_DAYS
from rental_lake.lake import Lake
from rental_lake.metrics.demand import compute_market_occupancy
from rental_lake.metrics.rates import market_adr

REVENUE_COLUMNS = ("adr", "occupancy_est", "revpar", "revenue_mo", "revenue_year")

# Investor score parameters: component weights, the ADR and monthly revenue at which their
# components are capped, and the penalty for each regulation level.
_SCORE_WEIGHTS = {"occ_component": 0.4, "adr_component": 0.3, "revenue_component": 0.3}
_MAX_SCORE_ADR = 10_000
_MAX_SCORE_REVENUE_MO = 200_000
_REGULATION_PENALTIES = {"Low": 0.0, "Moderate": 0.05, "High": 0.15}


def with_revenue(df: DataFrame) -> DataFrame:
    """Add revenue per available night, month and year, from ``adr`` and ``occupancy_est``."""
    revpar = col("adr") * col("occupancy_est")
    return df.withColumns(
        {
            "revpar": revpar,
            "revenue_mo": revpar * MONTH_DAYS,
            "revenue_year": revpar * YEAR_DAYS,
        }
    )


def compute_rate_and_occupancy(lake: Lake) -> DataFrame:
    """Join ``market_adr`` and ``compute_market_occupancy`` by market and add the derived revenue."""
    return with_revenue(
        market_adr(lake).join(compute_market_occupancy(lake), "market_id")
    )


def compute_market_revenue(lake: Lake) -> DataFrame:
    """Estimate the revenue of a typical listing in each market."""
    return compute_rate_and_occupancy(lake).select(
        "market_id", *REVENUE_COLUMNS, "is_partial"
    )


def market_scores(lake: Lake, revenue: DataFrame) -> DataFrame:
    """Score each market from 0 to 1 using its row in ``revenue``. Missing metrics count as zero."""

    def normalize(column: str, cap: int) -> Column:
        return least(zeroifnull(column) / cap, lit(1.0))

    penalties = [
        when(col("regulation") == k, v) for k, v in _REGULATION_PENALTIES.items()
    ]
    components = {
        "occ_component": zeroifnull("occupancy_est"),
        "adr_component": normalize("adr", _MAX_SCORE_ADR),
        "revenue_component": normalize("revenue_mo", _MAX_SCORE_REVENUE_MO),
        "regulation_penalty": coalesce(*penalties, lit(0.0)),
    }
    weighted_sum = sum(
        weight * col(component) for component, weight in _SCORE_WEIGHTS.items()
    )
    score = greatest(weighted_sum - col("regulation_penalty"), lit(0.0))
    scored = lake["markets"].join(revenue, "market_id", "left").withColumns(components)
    return lake.dated(scored.select("market_id", score.alias("score"), *components))
