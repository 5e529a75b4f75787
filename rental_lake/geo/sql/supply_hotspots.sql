-- uses: listing_cells
WITH RECURSIVE dense AS (
    SELECT geohash AS cell, grid_row, grid_column, count(*) AS listing_count
    FROM listing_cells JOIN listings USING (room_id)
    WHERE last_seen >= DATE '2026-06-01' AND geohash IS NOT NULL
    GROUP BY geohash, grid_row, grid_column
    QUALIFY count(*) >= avg(count(*)) OVER ()
), touching AS (
    SELECT a.cell, b.cell AS other
    FROM dense a JOIN dense b
        ON abs(a.grid_row - b.grid_row) <= 1 AND abs(a.grid_column - b.grid_column) <= 1
), reach AS (
    SELECT * FROM touching
    UNION
    SELECT reach.cell, touching.other FROM reach JOIN touching ON touching.cell = reach.other
)
SELECT cell, listing_count, hotspot_id, count(*) OVER hotspot AS hotspot_cells,
    CAST(sum(listing_count) OVER hotspot AS BIGINT) AS hotspot_listings
FROM dense JOIN (SELECT cell, min(other) AS hotspot_id FROM reach GROUP BY cell) USING (cell)
WINDOW hotspot AS (PARTITION BY hotspot_id)
