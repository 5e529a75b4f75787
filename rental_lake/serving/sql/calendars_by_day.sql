-- uses: daily_observations
WITH days AS (
    SELECT DATE '2026-06-15' - CAST(range AS INT) AS day FROM range(90)
), scrapes_then AS (
    SELECT day, room_id, max(scraped_at) AS scraped_at
    FROM days JOIN (SELECT DISTINCT room_id, scraped_at FROM calendar_scrapes) ON scraped_at < day
    GROUP BY ALL
)
SELECT day, market_id, room_id, night, available, price
FROM scrapes_then
JOIN daily_observations USING (room_id, scraped_at)
JOIN (SELECT DISTINCT * FROM listing_markets) USING (room_id)
