SELECT q.room_id, check_in, check_out, adults, nightly, as_of AS snapshot_as_of, search_price,
    nightly / search_price AS price_ratio
FROM price_quotes q
LEFT JOIN search_snapshots s ON s.room_id = q.room_id AND search_price > 0
    AND as_of BETWEEN scraped_at - INTERVAL 7 DAY AND scraped_at
WHERE nightly > 0 AND scraped_at IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY q.room_id, check_in, check_out, adults ORDER BY as_of DESC, market_id) = 1
