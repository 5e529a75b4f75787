-- uses: listing_cells, newest_snapshots
SELECT left(geohash, cell_length) AS cell, cell_length, count(*) AS listing_count,
    count(*) FILTER (search_price > 0) AS priced_count,
    avg(search_price) FILTER (search_price > 0) AS mean_price
FROM (SELECT *, unnest([4, 5, 6]) AS cell_length FROM listing_cells)
JOIN listings USING (room_id)
LEFT JOIN newest_snapshots USING (room_id)
WHERE last_seen >= DATE '2026-06-01' AND geohash IS NOT NULL
GROUP BY ALL
