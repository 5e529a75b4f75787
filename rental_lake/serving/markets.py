"""Queries for the market directory, the leaderboard, and each market's stored KPI tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    desc,
    desc_nulls_last,
    lit,
    row_number,
    sort_array,
    struct,
)

from rental_lake.clock import QUARTER_DAYS
from rental_lake.functions.arrays import coalesce_to_empty_array
from rental_lake.lake import Lake
from rental_lake.metrics import investment
from rental_lake.metrics.hosts import host_shares
from rental_lake.operators.ranking import first_per_key, top_n_per_key
from rental_lake.serving.paging import validate_limit
from rental_lake.sources.tables import TABLES

MAX_HOSTS = 500

# Labels that tell the front end how the leaderboard metrics were derived.
_METHOD_LABELS = {
    "occupancy_method": "occupied_inferred_over_vacant",
    "adr_method": "quotes_then_search",
    "regulation_source": "manual_seed",
}


def latest(lake: Lake, table: str) -> DataFrame:
    """Return the latest row per key of a daily table, including keys absent from later days."""
    keys = [column for column in TABLES[table].key if column != "as_of"]
    return first_per_key(lake[table], keys, [desc("as_of")])


def market_directory(lake: Lake, active_only: bool = True) -> DataFrame:
    """Return markets ranked by name, each with its event IDs sorted by start date."""
    markets = lake["markets"].where("active") if active_only else lake["markets"]
    event_sort_key = struct(col("start_date").isNull(), "start_date", "event_id")
    events = (
        market_events(lake)
        .groupBy("market_id")
        .agg(sort_array(collect_list(event_sort_key))["event_id"].alias("event_ids"))
    )
    return markets.join(events, "market_id", "left").select(
        "market_id",
        _market_rank().alias("list_order"),
        "name",
        "state",
        "regulation",
        coalesce_to_empty_array(col("event_ids")).alias("event_ids"),
    )


def market(lake: Lake, market_id: str) -> DataFrame:
    """Return the configuration of one market."""
    return _filter_by_market(lake["markets"], market_id)


def market_events(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return demand events sorted by start date, for one market or all markets."""
    sort_columns = [asc_nulls_last("start_date"), "market_id", "event_id"]
    return _filter_by_market(lake.market_events, market_id).orderBy(*sort_columns)


def market_kpis(lake: Lake) -> DataFrame:
    """Return the latest stored KPIs for each active market, or nulls if it has none."""
    kpis = latest(lake, "market_kpi_daily").withColumnsRenamed(
        {"supply_mom": "supply_up", "revenue_mom": "revenue_up"}
    )
    active_markets = (
        lake["markets"]
        .where("active")
        .select("market_id", "name", "state", "regulation")
    )
    labels = {column: lit(label) for column, label in _METHOD_LABELS.items()}
    return active_markets.join(kpis, "market_id", "left").withColumns(labels)


def leaderboard(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the latest stored KPIs and score per active market, ranked by live listing count."""
    kpis = market_kpis(lake)
    scores = latest(lake, "market_scores").select("market_id", "score")
    ranked = kpis.join(scores, "market_id", "left").select(
        "market_id",
        _market_rank(desc_nulls_last("active_listings_live")).alias("market_rank"),
        *kpis.drop("market_id", *_METHOD_LABELS).columns,
        "score",
        *_METHOD_LABELS,
    )
    return _filter_by_market(ranked, market_id).orderBy("market_rank")


def market_score(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the latest stored investor score."""
    return _filter_by_market(latest(lake, "market_scores"), market_id)


def market_bedrooms(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the latest stored KPIs per bedroom count, in ascending order."""
    return _filter_by_market(latest(lake, "kpi_by_bedrooms"), market_id).orderBy(
        "market_id", "bedrooms"
    )


def market_property_types(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the latest stored KPIs per property type, most common first."""
    df = _filter_by_market(latest(lake, "kpi_by_property_type"), market_id)
    return df.orderBy("market_id", desc("listing_count"), "property_type")


def market_seasons(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the stored monthly blocked-night share and ADR in chronological order."""
    return _filter_by_market(lake["market_seasonality"], market_id).orderBy(
        "market_id", "year_month"
    )


def market_forward_history(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the stored forward demand by horizon, most recent date first."""
    df = _filter_by_market(lake["market_forward"], market_id)
    return df.orderBy("market_id", "horizon_days", desc("as_of"))


def market_velocity(lake: Lake, market_id: str) -> DataFrame:
    """Return a market's new-listing counts for the 90 most recent stored dates."""
    df = _filter_by_market(lake["listing_velocity"], market_id)
    return df.orderBy(desc("as_of")).limit(QUARTER_DAYS)


def market_amenity_premiums(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the stored amenity premiums, sorted by date and ADR lift, both descending."""
    df = _filter_by_market(lake["amenity_premiums"], market_id)
    return df.orderBy(
        "market_id", desc("as_of"), desc_nulls_last("adr_lift"), "amenity"
    )


def market_investment(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the two-bedroom investment metrics, sorted by market name."""
    return _filter_by_market(
        investment.compute_two_bedroom_investment(lake), market_id
    ).orderBy("name", "market_id")


def market_sales(lake: Lake, market_id: str | None = None) -> DataFrame:
    """Return the properties for sale."""
    return _filter_by_market(investment.get_properties_for_sale(lake), market_id)


def top_hosts(lake: Lake, market_id: str | None = None, limit: int = 50) -> DataFrame:
    """Return the hosts with the most live listings, for one market or per market."""
    validate_limit(limit, MAX_HOSTS)
    shares = _filter_by_market(host_shares(lake), market_id)
    sort_columns = [desc("listing_count"), "host_id"]
    ranked = top_n_per_key(shares, ["market_id"], sort_columns, limit, "host_rank")
    return ranked.orderBy("market_id", "host_rank")


def _filter_by_market(df: DataFrame, market_id: str | None) -> DataFrame:
    return df if market_id is None else df.where(col("market_id") == market_id)


def _market_rank(*sort_columns: Column) -> Column:
    """Rank markets. The unpartitioned window is safe: there is one row per configured market."""
    return row_number().over(Window.orderBy(*sort_columns, "name", "market_id"))
