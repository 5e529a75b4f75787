-- uses: daily_observations
WITH known AS (
    SELECT room_id, night, lead_days, arg_max(available, as_of) AS available
    FROM (SELECT *, unnest([0, 3, 7, 14, 21, 28]) AS lead_days FROM daily_observations)
    WHERE night < DATE '2026-06-15' AND as_of <= night - lead_days
    GROUP BY ALL
)
SELECT market_id, strftime(night, '%Y-%m') AS year_month, lead_days, count(*) AS known_nights,
    count(*) FILTER (NOT available) AS blocked_nights,
    avg(CAST(NOT available AS INT)) AS blocked_share
FROM known JOIN listing_markets USING (room_id)
GROUP BY ALL
