-- uses: flatten_calendar_days
WITH fetched AS (
    SELECT * EXCLUDE (entry_index) FROM flatten_calendar_days
    QUALIFY entry_index = max(entry_index) OVER (PARTITION BY fetch_id, night)
), stored AS (
    SELECT DISTINCT * EXCLUDE (market_id, received_at) FROM calendar_scrapes
)
SELECT * EXCLUDE (fetch_id) FROM (SELECT * FROM stored UNION ALL BY NAME SELECT * FROM fetched)
QUALIFY rank() OVER (PARTITION BY room_id, scraped_at ORDER BY fetch_id DESC NULLS LAST) = 1
