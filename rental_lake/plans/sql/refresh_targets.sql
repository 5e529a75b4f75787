WITH candidates AS (
    SELECT * FROM listing_markets JOIN listings USING (room_id) SEMI JOIN markets USING (market_id)
), due AS (
    SELECT *, 'details' AS task, details_scraped_at AS refreshed_at, 50 AS budget FROM candidates
    WHERE coalesce(details_scraped_at < DATE '2026-06-08', true)
    UNION ALL
    SELECT *, 'calendar', calendar_scraped_at, 200 FROM candidates
    WHERE coalesce(calendar_scraped_at < DATE '2026-06-14', true)
    UNION ALL
    SELECT *, 'quote', NULL, 10 FROM candidates
)
SELECT market_id, task, room_id,
    CAST(row_number() OVER (PARTITION BY market_id, task
        ORDER BY refreshed_at NULLS FIRST, last_seen DESC NULLS LAST, room_id) AS INT) AS queue_rank
FROM due
QUALIFY queue_rank <= budget
