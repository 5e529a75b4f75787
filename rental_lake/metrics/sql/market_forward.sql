-- uses: current_calendars
SELECT DATE '2026-06-15' AS as_of, h.market_id, horizon_days, count(night) AS listing_nights,
    avg(CAST(NOT available AS INT)) AS blocked_pct, avg(CAST(available AS INT)) AS available_pct
FROM (SELECT market_id, unnest([30, 90]) AS horizon_days FROM markets) h
LEFT JOIN (SELECT * FROM current_calendars JOIN listing_markets USING (room_id)) c
    ON c.market_id = h.market_id AND night - DATE '2026-06-15' BETWEEN 0 AND horizon_days - 1
GROUP BY h.market_id, horizon_days
