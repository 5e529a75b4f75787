-- uses: daily_observations
SELECT room_id, night, as_of, lag(as_of) OVER earlier AS prev_as_of,
    CASE
        WHEN available < lag(available) OVER earlier THEN 'closed'
        WHEN available > lag(available) OVER earlier THEN 'reopened'
        WHEN price <> lag(price) OVER earlier THEN 'repriced'
    END AS change_type,
    lag(price) OVER earlier AS prev_price, price
FROM daily_observations
WINDOW earlier AS (PARTITION BY room_id, night ORDER BY as_of)
QUALIFY change_type IS NOT NULL
