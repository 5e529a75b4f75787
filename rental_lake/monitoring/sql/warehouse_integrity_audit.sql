WITH keyed (table_name, room_id, market_id, row_key) AS (
    SELECT 'listings', room_id, NULL, json_array(room_id) FROM listings
    UNION ALL
    SELECT 'listing_markets', room_id, market_id, json_array(room_id, market_id)
    FROM listing_markets
    UNION ALL
    SELECT 'search_snapshots', room_id, market_id, json_array(as_of, market_id, room_id)
    FROM search_snapshots
    UNION ALL
    SELECT 'price_quotes', room_id, NULL, json_array(room_id, check_in, check_out, adults)
    FROM price_quotes
    UNION ALL
    SELECT 'review_guests', room_id, NULL, json_array(room_id, review_id) FROM review_guests
    UNION ALL
    SELECT 'comp_set_members', room_id, market_id, json_array(comp_set_id, room_id)
    FROM comp_set_members
    UNION ALL
    SELECT 'calendar_scrapes', room_id, market_id, json_array(room_id, night, scraped_at)
    FROM calendar_scrapes
)
SELECT table_name, count(row_key) AS row_count,
    count(row_key) - count(DISTINCT row_key) AS repeated_rows,
    count(room_id) FILTER (room_id NOT IN (SELECT room_id FROM listings)) AS unknown_room_rows,
    count(room_id) FILTER (room_id NOT IN (SELECT room_id FROM listing_markets))
        AS unlinked_room_rows,
    count(market_id) FILTER (market_id NOT IN (SELECT market_id FROM markets))
        AS unknown_market_rows
FROM unnest(['listings', 'listing_markets', 'search_snapshots', 'price_quotes', 'review_guests',
    'comp_set_members', 'calendar_scrapes']) audited (table_name)
LEFT JOIN keyed USING (table_name)
GROUP BY table_name
