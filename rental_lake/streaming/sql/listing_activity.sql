-- uses: sighted_listings, link_listing_markets, append_search_snapshots
SELECT * EXCLUDE (is_new),
    (SELECT count(*) FROM link_listing_markets k WHERE k.room_id = l.room_id) AS market_count,
    (SELECT count(*) FROM append_search_snapshots s WHERE s.room_id = l.room_id) AS snapshot_count
FROM sighted_listings l
