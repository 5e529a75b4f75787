-- uses: market_trends, professional_host_share, guest_origins
SELECT as_of, market_id, active_listings_ttm, a.active_listings_live, r.adr, adr_p25, adr_p50,
    adr_p75, r.occupancy_est, revpar, r.revenue_mo, revenue_year, supply_up AS supply_mom,
    revenue_up AS revenue_mom, professional_host_pct, top_guest_origin, intl_guest_pct,
    window_days, r.is_partial
FROM active_listings a
JOIN market_adr USING (market_id)
JOIN market_occupancy USING (market_id)
JOIN market_revenue r USING (market_id)
JOIN market_trends USING (market_id)
JOIN professional_host_share USING (market_id)
JOIN guest_origins USING (market_id)
