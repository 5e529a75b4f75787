"""Test the SQL views used by the front end."""

from rental_lake.plans.intake import load_property_feeds
from rental_lake.serving.views import VIEWS, publish_views
from rental_lake.sources.warehouse import Warehouse
from tests import samples
from tests.support import TODAY, at, day, table, tables, collect_tuples
from tests.test_occupancy import load
from tests.test_serving import make_fact_row

# The columns that dashboards rely on.
VIEW_COLUMNS = {
    "v_listing_latest": """room_id title name latitude longitude geohash property_type bedrooms beds
        bathrooms person_capacity host_id rating_value review_count is_superhost photo_count
        amenity_count first_seen last_seen details_scraped_at calendar_scraped_at last_search_price
        last_search_currency last_search_as_of""",
    "v_market_kpis": """market_id name state regulation as_of active_listings_ttm
        active_listings_live adr adr_p25 adr_p50 adr_p75 occupancy_est revpar revenue_mo
        revenue_year supply_up revenue_up professional_host_pct top_guest_origin intl_guest_pct
        window_days is_partial occupancy_method adr_method regulation_source""",
    "v_market_kpis_2bd": """market_id name regulation as_of listing_count adr occupancy_est revpar
        revenue_mo revenue_year property_price_2bd yield ltr_rent_mo_2bd rent_gap_mo
        property_price_source ltr_source""",
    "v_market_by_bedrooms": """as_of market_id bedrooms listing_count adr occupancy_est revpar
        revenue_mo revenue_year""",
    "v_market_by_property_type": """as_of market_id property_type listing_count adr occupancy_est
        revpar revenue_mo""",
    "v_market_seasonality": "market_id year_month occupancy_est adr listing_nights",
    "v_market_forward_90d": "as_of market_id horizon_days blocked_pct available_pct",
    "v_market_scores": """as_of market_id score occ_component adr_component revenue_component
        regulation_penalty""",
    "v_market_trends": "market_id as_of active_listings_live supply_up revenue_mo revenue_up",
    "v_host_concentration": "market_id host_id listing_count supply_share",
    "v_listing_calendar_forward": "room_id night available price currency scraped_at",
    "v_properties_for_sale": """market_id listing_ext_id bedrooms asking_price url as_of source
        market_name est_revenue_year_2bd""",
    "v_comp_set_metrics": """comp_set_id comp_set_name market_id room_id title bedrooms rating_value
        review_count last_seen""",
    "v_market_events": "event_id name start_date end_date demand market_id",
    "v_occupancy_history": """room_id night status became_unavailable_on last_available
        observation_count updated_at market_id""",
    "v_market_velocity": "as_of market_id new_listings_7d new_listings_30d active_live",
    "v_amenity_premiums_latest": """as_of market_id amenity listings_with adr_with adr_without
        adr_lift""",
}


def test_empty_warehouse_publishes_all_view_schemas_without_writing(spark, tmp_path):
    feed = tables(spark, calendar_scrapes=samples.scrape(1, at(-1), 0, "o"))
    views = publish_views(Warehouse(spark, tmp_path, feed), TODAY)
    actual_columns = {
        name: spark.sql(f"SELECT * FROM {name}").columns for name in VIEWS
    }
    assert actual_columns == {
        name: columns.split() for name, columns in VIEW_COLUMNS.items()
    }
    assert views.control_totals().isEmpty() and not list(tmp_path.iterdir())


def test_views_reflect_subsequent_loads(spark, tmp_path):
    inputs = {
        "markets": [samples.market("bay")],
        "listing_markets": samples.links("bay", 1, 1),
    }
    warehouse = samples.create_warehouse(spark, tmp_path, **inputs)
    publish_views(warehouse, TODAY)
    load(
        warehouse,
        samples.scrape(1, at(-3), -1, "oo") + samples.scrape(1, at(-2), -1, "ox"),
    )
    nights = spark.sql(
        "SELECT night, status, updated_at, market_id FROM v_occupancy_history"
    )
    assert collect_tuples(nights) == [
        (day(-1), "vacant", at(-2, 0), "bay"),
        (TODAY, "occupied_inferred", at(-2, 0), "bay"),
    ]
    assert collect_tuples(spark.table("v_listing_calendar_forward"), "night") == [
        (TODAY,)
    ]

    sale = make_fact_row("bay", 0, record_id=1, feed="sale", listing_ext_id="villa")
    load_property_feeds(warehouse.fed(tables(spark, property_feeds=[sale])))
    assert collect_tuples(spark.table("v_properties_for_sale"), "listing_ext_id") == [
        ("villa",)
    ]
    publish_views(warehouse, day(1))
    assert spark.table("v_listing_calendar_forward").isEmpty()


def test_daily_views_show_latest_date_from_any_writer(spark, tmp_path):
    views = publish_views(Warehouse(spark, tmp_path), TODAY)
    other_writer = Warehouse(spark, tmp_path)
    market_days = [("bay", -2), ("bay", -1), ("hill", -5)]
    for name, columns in (
        ("market_scores", {}),
        ("market_forward", {"horizon_days": 30}),
    ):
        other_writer.replace(
            name,
            table(spark, name, [make_fact_row(*key, **columns) for key in market_days]),
        )
    expected = [(market_id, day(offset)) for market_id, offset in market_days]
    assert (
        collect_tuples(views.sql("SELECT market_id, as_of FROM v_market_scores"))
        == expected[1:]
    )
    assert (
        collect_tuples(views.sql("SELECT market_id, as_of FROM v_market_forward_90d"))
        == expected
    )
