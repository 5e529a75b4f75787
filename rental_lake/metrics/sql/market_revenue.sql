-- uses: market_adr, market_occupancy
SELECT market_id, adr, occupancy_est, adr * occupancy_est AS revpar, revpar * 30 AS revenue_mo,
    revpar * 365 AS revenue_year, is_partial
FROM market_adr JOIN market_occupancy USING (market_id)
