-- uses: kpi_by_segment
SELECT as_of, market_id, TRY_CAST(segment AS INT) AS bedrooms, listing_count, adr, occupancy_est,
    revpar, revenue_mo, revenue_year
FROM kpi_by_segment
WHERE dimension = 'bedrooms'
