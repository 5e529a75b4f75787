"""The SQL views that dashboards query by name."""

from collections.abc import Callable
from datetime import date
from functools import reduce
from threading import Lock
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from rental_lake.lake import Lake
from rental_lake.metrics import investment
from rental_lake.metrics.demand import FORWARD_HORIZONS
from rental_lake.metrics.hosts import host_shares
from rental_lake.occupancy.history import NIGHT_FACT_COLUMNS
from rental_lake.serving import listings
from rental_lake.serving.markets import latest, market_kpis
from rental_lake.sources.warehouse import Warehouse

# A session has one set of views. Its token prevents a previously published warehouse from
# overwriting them.
_publications: WeakKeyDictionary[SparkSession, object] = WeakKeyDictionary()


def _build_two_bedroom_kpis_view(lake: Lake) -> DataFrame:
    metrics = investment.compute_two_bedroom_investment(lake).withColumnRenamed(
        "gross_yield", "yield"
    )
    is_benchmark = col("bedrooms") == investment.BENCHMARK_BEDROOMS
    as_of_dates = (
        latest(lake, "kpi_by_bedrooms").where(is_benchmark).select("market_id", "as_of")
    )
    joined = metrics.join(as_of_dates, "market_id", "left")
    return joined.select(*metrics.columns[:3], "as_of", *metrics.columns[3:])


def _build_forward_demand_view(lake: Lake) -> DataFrame:
    forward_demand = lake["market_forward"].drop("listing_nights")
    return forward_demand.where(col("horizon_days").isin(*FORWARD_HORIZONS))


def _build_trends_view(lake: Lake) -> DataFrame:
    return latest(lake, "market_kpi_daily").selectExpr(
        "market_id",
        "as_of",
        "active_listings_live",
        "supply_mom AS supply_up",
        "revenue_mo",
        "revenue_mom AS revenue_up",
    )


def _build_properties_for_sale_view(lake: Lake) -> DataFrame:
    properties = investment.get_properties_for_sale(lake)
    return _move_columns_first(
        properties, "market_id", "listing_ext_id", "bedrooms", "asking_price", "url"
    )


def _build_comp_sets_view(lake: Lake) -> DataFrame:
    return _move_columns_first(
        listings.comp_set_metrics(lake), "comp_set_id", "comp_set_name", "market_id"
    )


def _build_events_view(lake: Lake) -> DataFrame:
    return _move_columns_first(
        lake["market_events"], "event_id", "name", "start_date", "end_date", "demand"
    )


def _build_occupancy_history_view(lake: Lake) -> DataFrame:
    updated_at = col("last_seen_on").cast("timestamp_ntz").alias("updated_at")
    nights = lake.night_history.join(
        lake["listing_markets"].distinct(), "room_id", "left"
    )
    return nights.select(
        "room_id", "night", *NIGHT_FACT_COLUMNS, updated_at, "market_id"
    )


def _move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(
        *columns, *(column for column in df.columns if column not in columns)
    )


# Maps each view name to its builder function and the measure summed in its control totals.
VIEWS: dict[str, tuple[Callable[[Lake], DataFrame], str]] = {
    "v_listing_latest": (listings.listing_cards, "last_search_price"),
    "v_market_kpis": (market_kpis, "revenue_mo"),
    "v_market_kpis_2bd": (_build_two_bedroom_kpis_view, "property_price_2bd"),
    "v_market_by_bedrooms": (lambda lake: latest(lake, "kpi_by_bedrooms"), "adr"),
    "v_market_by_property_type": (
        lambda lake: latest(lake, "kpi_by_property_type"),
        "adr",
    ),
    "v_market_seasonality": (
        lambda lake: lake["market_seasonality"].drop("as_of"),
        "occupancy_est",
    ),
    "v_market_forward_90d": (_build_forward_demand_view, "blocked_pct"),
    "v_market_scores": (lambda lake: latest(lake, "market_scores"), "score"),
    "v_market_trends": (_build_trends_view, "supply_up"),
    "v_host_concentration": (
        lambda lake: host_shares(lake.with_distinct_links()),
        "listing_count",
    ),
    "v_listing_calendar_forward": (listings.forward_calendars, "price"),
    "v_properties_for_sale": (_build_properties_for_sale_view, "est_revenue_year_2bd"),
    "v_comp_set_metrics": (_build_comp_sets_view, "review_count"),
    "v_market_events": (_build_events_view, "datediff(end_date, start_date)"),
    "v_occupancy_history": (_build_occupancy_history_view, "observation_count"),
    "v_market_velocity": (
        lambda lake: latest(lake, "listing_velocity"),
        "new_listings_30d",
    ),
    "v_amenity_premiums_latest": (
        lambda lake: latest(lake, "amenity_premiums"),
        "adr_with",
    ),
}


class _ReadTrackingWarehouse:
    """Warehouse wrapper that tracks the directories read and treats unwritten tables as empty."""

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._read: dict[str, list[str]] = {}

    def __contains__(self, name: str) -> bool:
        return True

    def __getitem__(self, name: str) -> DataFrame:
        self._read.setdefault(name, self._warehouse.listed(name))
        return self._warehouse[name]

    def have_changed(self) -> bool:
        return any(
            self._warehouse.listed(name) != folders
            for name, folders in self._read.items()
        )


class PublishedViews:
    """Manages ``VIEWS`` as session-scoped temporary views for one warehouse and reporting date."""

    def __init__(self, warehouse: Warehouse, as_of: date):
        self._warehouse, self._as_of = warehouse, as_of
        self._sources: dict[str, _ReadTrackingWarehouse] = {}
        self._lock = Lock()

    def refresh(self) -> None:
        """Register each view that is new or whose source tables changed, without reading rows."""
        with self._lock:
            for name, (build_view, _) in VIEWS.items():
                if name not in self._sources or self._sources[name].have_changed():
                    tables = _ReadTrackingWarehouse(self._warehouse)
                    build_view(Lake(tables, self._as_of)).createOrReplaceTempView(name)
                    self._sources[name] = tables

    def sql(self, statement: str) -> DataFrame:
        """Refresh the views to pick up data loaded by other applications, then run a query."""
        self.refresh()
        return self._warehouse.spark.sql(statement)

    def control_totals(self) -> DataFrame:
        """Return the row count and the measure's non-null count and sum, per view and market."""

        def compute_totals(name: str) -> DataFrame:
            df = self._warehouse.spark.table(name)
            measure = expr(VIEWS[name][1])
            market_id = col("market_id") if "market_id" in df.columns else lit(None)
            group_keys = lit(name).alias("view_name"), market_id.cast("string").alias(
                "market_id"
            )
            return df.groupBy(*group_keys).agg(
                count("*").alias("row_count"),
                count(measure).alias("measure_count"),
                F.sum(measure.cast("double")).alias("measure_total"),
            )

        self.refresh()
        return reduce(DataFrame.union, map(compute_totals, VIEWS))


def publish_views(warehouse: Warehouse, as_of: date) -> PublishedViews:
    """Register all ``VIEWS`` for ``spark.sql``, replacing earlier ones. No tables are modified.

    The views read the stored tables and refresh after every load through ``warehouse``. Views of
    daily metrics show the latest row per key, except for forward demand, which shows all dates.
    """
    views = PublishedViews(warehouse.fed({}), as_of)
    publication_token = _publications[warehouse.spark] = object()

    def refresh_if_active() -> None:
        if _publications[warehouse.spark] is publication_token:
            views.refresh()

    refresh_if_active()
    warehouse.followers["views"] = refresh_if_active
    return views
