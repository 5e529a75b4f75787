-- uses: calendars_by_day, market_kpi_backfill
WITH ahead AS (
    SELECT market_id, day AS as_of,
        count(*) FILTER (night - day < 30) AS month_nights,
        avg(CAST(NOT available AS INT)) FILTER (night - day < 30) AS month_blocked,
        count(*) AS quarter_nights, avg(CAST(NOT available AS INT)) AS quarter_blocked
    FROM calendars_by_day
    WHERE night - day BETWEEN 0 AND 89
    GROUP BY ALL
)
SELECT market_id, as_of, CAST(DATE '2026-06-16' - as_of AS INT) AS recency_rank,
    coalesce(month_nights, 0) AS nights_30d, month_blocked AS blocked_pct_30d,
    1 - month_blocked AS available_pct_30d,
    coalesce(quarter_nights, 0) AS nights_90d, quarter_blocked AS blocked_pct_90d,
    1 - quarter_blocked AS available_pct_90d,
    new_listings_7d, new_listings_30d, active_listings_live AS active_live
FROM market_kpi_backfill LEFT JOIN ahead USING (market_id, as_of)
