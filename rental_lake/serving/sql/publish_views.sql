-- uses: listing_latest, market_kpis_ranked, invest_two_bedroom, kpi_by_bedrooms, kpi_by_property_type, market_seasonality, market_forward, market_scores, market_trends, host_concentration, calendar_forward_90d, properties_for_sale, comp_set_metrics, seed_warehouse, occupancy_history_by_market, listing_velocity, amenity_premiums
WITH measures (view_name, market_id, measure) AS (
    SELECT 'v_listing_latest', NULL::VARCHAR, last_search_price FROM listing_latest
    UNION ALL SELECT 'v_market_kpis', market_id, revenue_mo FROM market_kpis_ranked
    UNION ALL SELECT 'v_market_kpis_2bd', market_id, property_price_2bd FROM invest_two_bedroom
    UNION ALL SELECT 'v_market_by_bedrooms', market_id, adr FROM kpi_by_bedrooms
    UNION ALL SELECT 'v_market_by_property_type', market_id, adr FROM kpi_by_property_type
    UNION ALL SELECT 'v_market_seasonality', market_id, occupancy_est FROM market_seasonality
    UNION ALL SELECT 'v_market_forward_90d', market_id, blocked_pct FROM market_forward
    UNION ALL SELECT 'v_market_scores', market_id, score FROM market_scores
    UNION ALL SELECT 'v_market_trends', market_id, supply_up FROM market_trends
    UNION ALL SELECT 'v_host_concentration', market_id, listing_count FROM host_concentration
    UNION ALL SELECT 'v_listing_calendar_forward', NULL, price FROM calendar_forward_90d
    UNION ALL SELECT 'v_properties_for_sale', market_id, est_revenue_year_2bd FROM properties_for_sale
    UNION ALL SELECT 'v_comp_set_metrics', market_id, review_count FROM comp_set_metrics
    UNION ALL SELECT 'v_market_events', market_id, end_date - start_date FROM seed_warehouse
    UNION ALL SELECT 'v_occupancy_history', market_id, observation_count FROM occupancy_history_by_market
    UNION ALL SELECT 'v_market_velocity', market_id, new_listings_30d FROM listing_velocity
    UNION ALL SELECT 'v_amenity_premiums_latest', market_id, adr_with FROM amenity_premiums
)
SELECT view_name, market_id, count(*) AS row_count, count(measure) AS measure_count,
    sum(measure) AS measure_total
FROM measures
GROUP BY view_name, market_id
