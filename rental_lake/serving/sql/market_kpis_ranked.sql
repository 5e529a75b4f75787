-- uses: market_kpi_daily, market_scores
SELECT market_id,
    CAST(row_number() OVER (ORDER BY active_listings_live DESC, name, market_id) AS INT)
        AS market_rank,
    name, state, regulation,
    k.* EXCLUDE (market_id) RENAME (supply_mom AS supply_up, revenue_mom AS revenue_up), score,
    'occupied_inferred_over_vacant' AS occupancy_method, 'quotes_then_search' AS adr_method,
    'manual_seed' AS regulation_source
FROM markets JOIN market_kpi_daily k USING (market_id) JOIN market_scores USING (market_id)
WHERE active
