SELECT DATE '2026-06-15' AS as_of, market_id,
    count(*) FILTER (first_seen >= DATE '2026-06-08') AS new_listings_7d,
    count(*) FILTER (first_seen >= DATE '2026-05-16') AS new_listings_30d,
    count(*) FILTER (last_seen >= DATE '2026-06-01') AS active_live
FROM markets LEFT JOIN listing_markets USING (market_id) LEFT JOIN listings USING (room_id)
GROUP BY market_id
