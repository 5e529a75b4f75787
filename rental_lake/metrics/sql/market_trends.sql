-- uses: active_listings, market_revenue, market_kpi_backfill
SELECT DATE '2026-06-15' AS as_of, market_id, a.active_listings_live,
    b.active_listings_live AS prev_live,
    CASE WHEN prev_live > 0 THEN (a.active_listings_live - prev_live) / prev_live END AS supply_up,
    r.revenue_mo, b.revenue_mo AS prev_revenue_mo,
    CASE WHEN b.revenue_mo > 0 THEN (r.revenue_mo - b.revenue_mo) / b.revenue_mo END AS revenue_up
FROM active_listings a
JOIN market_revenue r USING (market_id)
JOIN market_kpi_backfill b USING (market_id)
WHERE b.as_of = DATE '2026-05-16'
