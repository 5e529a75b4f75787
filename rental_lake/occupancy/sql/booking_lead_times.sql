-- uses: night_history
SELECT market_id, strftime(night, '%Y-%m') AS year_month, count(*) AS booked_nights,
    avg(night - became_unavailable_on) AS mean_lead_days,
    quantile_cont(night - became_unavailable_on, 0.5) AS median_lead_days,
    quantile_cont(night - became_unavailable_on, 0.9) AS p90_lead_days,
    avg(CAST(last_available AS INT)) AS reopened_share
FROM night_history JOIN listing_markets USING (room_id)
WHERE status = 'occupied_inferred'
GROUP BY ALL
