SELECT market_id,
    count(*) FILTER (last_seen >= DATE '2026-06-15' - 365) AS active_listings_ttm,
    count(*) FILTER (last_seen >= DATE '2026-06-15' - 14) AS active_listings_live
FROM markets LEFT JOIN listing_markets USING (market_id) LEFT JOIN listings USING (room_id)
GROUP BY market_id
