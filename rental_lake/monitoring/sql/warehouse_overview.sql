-- uses: current_calendars, night_history, active_listings, sync_run_history
SELECT 'counts' AS section, item, CAST(NULL AS INT) AS item_rank, quantity, NULL AS detail
FROM (VALUES
    ('markets', (SELECT count(*) FROM markets)),
    ('active_markets', (SELECT count(*) FROM markets WHERE active)),
    ('listings', (SELECT count(*) FROM listings)),
    ('details', (SELECT count(details_scraped_at) FROM listings)),
    ('calendars', (SELECT count(*) FROM current_calendars)),
    ('observations', (SELECT count(*) FROM daily_observations)),
    ('night_history', (SELECT count(*) FROM night_history))
) sizes (item, quantity)
UNION ALL
SELECT 'top_markets', market_id,
    CAST(row_number() OVER (ORDER BY active_listings_live DESC, name, market_id) AS INT) AS place,
    active_listings_live, name
FROM markets JOIN active_listings USING (market_id)
WHERE active
QUALIFY place <= 10
UNION ALL
SELECT 'last_sync', run_id, 1, rows_written, status FROM sync_run_history WHERE recency_rank = 1
