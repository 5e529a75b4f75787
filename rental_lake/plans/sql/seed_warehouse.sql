WITH targeted AS (
    SELECT DISTINCT * EXCLUDE (markets),
        unnest(if(coalesce(e.markets, []) IN ([], ['all']),
            (SELECT list(market_id) FROM markets), e.markets)) AS market_id
    FROM demand_events e
), seeded AS (
    SELECT market_id, coalesce(zoom, 12) AS zoom, true AS active, 0.15e0 AS platform_fee_pct,
        0.05e0 AS maintenance_pct
    FROM markets
)
SELECT event_id, market_id, name, start_date, end_date, demand, seeded.* EXCLUDE (market_id)
FROM targeted LEFT JOIN seeded USING (market_id)
WHERE market_id IS NOT NULL
