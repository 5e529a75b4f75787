-- uses: listing_segment_labels
SELECT market_id, dimension, segment, d.day AS as_of, count(DISTINCT room_id) AS listing_count,
    avg(search_price) FILTER (search_price > 0) AS adr
FROM (SELECT DATE '2026-06-15' - CAST(range AS INT) AS day FROM range(90)) d
JOIN search_snapshots s ON s.as_of >= d.day - 14 AND s.as_of < d.day
JOIN listing_segment_labels USING (room_id)
SEMI JOIN markets USING (market_id)
GROUP BY market_id, dimension, segment, d.day
QUALIFY d.day = max(d.day) OVER (PARTITION BY market_id, dimension, segment)
