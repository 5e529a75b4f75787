-- uses: sighted_listings
WITH placed AS (
    SELECT *, CAST(least(greatest(ceil((latitude + 90) / 180 * 32768), 1), 32768) - 1 AS INT) AS y,
        CAST(least(greatest(ceil((longitude + 180) / 360 * 32768), 1), 32768) - 1 AS INT) AS x,
        CAST(list_sum([(2 * ((x >> i) & 1) + ((y >> i) & 1)) << (2 * i) FOR i IN range(15)]) AS INT)
            AS code
    FROM sighted_listings
)
SELECT room_id, title, name, latitude, longitude,
    CASE WHEN latitude + longitude IS NOT NULL THEN array_to_string(
        [substr('0123456789bcdefghjkmnpqrstuvwxyz', (code >> shift) % 32 + 1, 1)
            FOR shift IN [25, 20, 15, 10, 5, 0]], '') END AS geohash,
    rating_value, review_count, first_seen, last_seen, is_new
FROM placed
