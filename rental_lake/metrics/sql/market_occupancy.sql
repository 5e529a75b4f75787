-- uses: night_history, current_calendars
WITH past AS (
    SELECT market_id, avg(CAST(status = 'occupied_inferred' AS INT)) AS share,
        count(DISTINCT night) AS size
    FROM night_history JOIN listing_markets USING (room_id)
    WHERE status IN ('occupied_inferred', 'vacant') AND DATE '2026-06-15' - night BETWEEN 1 AND 365
    GROUP BY market_id
), ahead AS (
    SELECT market_id, avg(CAST(NOT available AS INT)) AS share, least(count(*), 30) AS size
    FROM current_calendars JOIN listing_markets USING (room_id)
    WHERE night - DATE '2026-06-15' BETWEEN 0 AND 29
    GROUP BY market_id
)
SELECT market_id, coalesce(past.share, ahead.share) AS occupancy_est,
    CAST(coalesce(past.size, ahead.size) AS INT) AS window_days,
    past.share IS NULL AS used_forward, coalesce(past.size < 30, true) AS is_partial
FROM markets LEFT JOIN past USING (market_id) LEFT JOIN ahead USING (market_id)
