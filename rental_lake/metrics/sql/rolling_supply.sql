SELECT market_id, d.day AS as_of,
    count(DISTINCT room_id) FILTER (s.as_of >= d.day - 14) AS rooms_live,
    count(DISTINCT room_id) AS rooms_ttm
FROM (SELECT DATE '2026-06-15' - CAST(range AS INT) AS day FROM range(365)) d
JOIN search_snapshots s ON s.as_of >= d.day - 365 AND s.as_of < d.day
GROUP BY market_id, d.day
