-- The halvings of a geohash, carried out one by one.
WITH RECURSIVE halving AS (
    SELECT room_id, latitude, longitude, 0 AS step, 0 AS grid_row, 0 AS grid_column, 0 AS code
    FROM listings
    UNION ALL
    SELECT room_id, latitude, longitude, step + 1, 2 * grid_row + north, 2 * grid_column + east,
        4 * code + 2 * east + north
    FROM (
        SELECT *, CAST(latitude > 180 * (grid_row + 0.5) / pow(2, step) - 90 AS INT) AS north,
            CAST(longitude > 360 * (grid_column + 0.5) / pow(2, step) - 180 AS INT) AS east
        FROM halving
        WHERE step < 15
    )
)
SELECT room_id, grid_row, grid_column,
    CASE WHEN code IS NOT NULL THEN array_to_string(
        [substr('0123456789bcdefghjkmnpqrstuvwxyz', (code >> shift) % 32 + 1, 1)
            FOR shift IN [25, 20, 15, 10, 5, 0]], '') END AS geohash
FROM halving
WHERE step = 15
