WITH points AS (
    SELECT room_id, bedrooms, radians(latitude) AS lat, radians(longitude) AS lng
    FROM listings
    WHERE last_seen >= DATE '2026-06-01' AND bedrooms >= 0
        AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), distances AS (
    SELECT a.room_id, b.room_id AS comp_room_id,
        CAST(floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(pow(sin((b.lat - a.lat) / 2), 2)
            + cos(a.lat) * cos(b.lat) * pow(sin((b.lng - a.lng) / 2), 2))))) AS INT) AS distance_m
    FROM points a JOIN points b ON a.bedrooms = b.bedrooms AND a.room_id <> b.room_id
)
SELECT room_id, comp_room_id,
    CAST(row_number() OVER (PARTITION BY room_id ORDER BY distance_m, comp_room_id) AS INT)
        AS comp_rank,
    distance_m
FROM distances
WHERE distance_m <= 2000
QUALIFY comp_rank <= 5
