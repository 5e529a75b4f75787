"""Registry of CLI reports by name. Each takes a ``Lake`` and its own options."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from rental_lake.geo import cells, proximity
from rental_lake.metrics import demand, headline, hosts, rates, supply
from rental_lake.metrics import listings as performance
from rental_lake.metrics.investment import sale_net_yields
from rental_lake.models import blocks, forecast, prices, segments
from rental_lake.monitoring import overview, quality, runs
from rental_lake.plans.targets import refresh_targets
from rental_lake.serving import listings, markets, url_search

REPORTS: dict[str, Callable[..., DataFrame]] = {
    "markets": markets.market_directory,
    "market": markets.market,
    "events": markets.market_events,
    "leaderboard": markets.leaderboard,
    "score": markets.market_score,
    "bedrooms": markets.market_bedrooms,
    "property-types": markets.market_property_types,
    "seasonality": markets.market_seasons,
    "forward": markets.market_forward_history,
    "velocity": markets.market_velocity,
    "amenity-premiums": markets.market_amenity_premiums,
    "latest": markets.latest,
    "top-hosts": markets.top_hosts,
    "investment": markets.market_investment,
    "sales": markets.market_sales,
    "sale-yields": sale_net_yields,
    "trends": headline.market_trends,
    "event-lift": demand.event_demand_lift,
    "supply-cohorts": supply.supply_cohorts,
    "rolling-supply": supply.rolling_supply,
    "rate-quartiles": rates.calendar_rate_quartiles,
    "price-history": rates.price_history,
    "quote-gap": rates.quote_search_gap,
    "listing": listings.listing_card,
    "record": listings.listing_record,
    "listings": listings.market_listings,
    "calendar": listings.listing_calendar,
    "nights": listings.listing_nights,
    "performance": performance.listing_performance,
    "hosts": hosts.host_summaries,
    "host": listings.host_portfolio,
    "host-listings": listings.host_listings,
    "cohost-networks": hosts.cohost_networks,
    "comp-sets": listings.comp_set_metrics,
    "comp-benchmark": performance.comp_set_benchmark,
    "nearest-comps": proximity.nearest_comps,
    "markets-by-box": proximity.markets_by_box,
    "heatmap": cells.heatmap,
    "hotspots": cells.supply_hotspots,
    "forecast": forecast.occupancy_forecast,
    "owner-blocks": blocks.classify_closures,
    "segments": segments.listing_segments,
    "amenity-effects": prices.amenity_price_effects,
    "refresh-targets": refresh_targets,
    "overview": overview.warehouse_overview,
    "sizes": overview.table_sizes,
    "runs": runs.recent_runs,
    "coverage": quality.scrape_coverage,
    "calendar-totals": quality.calendar_totals,
    "crawl-coverage": url_search.crawl_coverage,
    "audit": quality.integrity_audit,
}
