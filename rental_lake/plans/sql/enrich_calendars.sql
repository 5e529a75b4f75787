-- uses: scrapes_with_fetched
WITH observations AS (
    SELECT * FROM scrapes_with_fetched
    QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY room_id, CAST(scraped_at AS DATE))
), compared AS (
    SELECT *,
        available < lag(available) OVER (PARTITION BY room_id, night ORDER BY scraped_at) AS flipped
    FROM observations
)
SELECT room_id, night, available, price, currency, scraped_at,
    CASE
        WHEN bool_or(flipped) OVER (PARTITION BY room_id, night) THEN 'occupied_inferred'
        WHEN night < DATE '2026-06-15' THEN if(available, 'vacant', 'always_blocked')
        ELSE if(available, 'open_future', 'blocked_future')
    END AS status
FROM compared
QUALIFY scraped_at = max(scraped_at) OVER (PARTITION BY room_id)
