-- uses: listing_latest
SELECT market_id, room_id,
    row_number() OVER (PARTITION BY market_id ORDER BY last_seen DESC NULLS LAST, room_id) - 1
        AS row_offset,
    CAST(row_offset // 100 + 1 AS INT) AS page_number, title, bedrooms, last_seen, last_search_price
FROM listing_markets JOIN listing_latest USING (room_id)
