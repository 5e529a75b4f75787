SELECT host_id, list(room_id ORDER BY room_id) AS room_ids, count(*) AS listing_count,
    count(*) FILTER (last_seen >= DATE '2026-06-01') AS live_listings,
    (SELECT count(DISTINCT market_id) FROM listing_markets JOIN listings o USING (room_id)
        WHERE o.host_id = l.host_id) AS market_count,
    CAST(coalesce(sum(review_count), 0) AS BIGINT) AS total_reviews, min(first_seen) AS first_seen
FROM listings l
WHERE host_id IS NOT NULL
GROUP BY host_id
