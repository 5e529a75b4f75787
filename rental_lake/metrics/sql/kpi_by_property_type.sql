-- uses: kpi_by_segment
SELECT as_of, market_id, segment AS property_type, listing_count, adr, occupancy_est, revpar,
    revenue_mo
FROM kpi_by_segment
WHERE dimension = 'property_type'
