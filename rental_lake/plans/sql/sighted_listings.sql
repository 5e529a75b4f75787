-- uses: sightings
WITH sighted AS (
    SELECT room_id,
        arg_max(COLUMNS('^(title|name|latitude|longitude|rating_value|review_count)$'),
            (as_of, market_id)),
        min(as_of) AS first_seen, max(as_of) AS last_seen
    FROM sightings
    GROUP BY room_id
)
SELECT room_id, coalesce(s.title, l.title) AS title, coalesce(s.name, l.name) AS name,
    coalesce(s.latitude, l.latitude) AS latitude, coalesce(s.longitude, l.longitude) AS longitude,
    coalesce(s.rating_value, l.rating_value) AS rating_value,
    coalesce(s.review_count, l.review_count) AS review_count,
    if(l.room_id IS NULL, s.first_seen, l.first_seen) AS first_seen,
    greatest(s.last_seen, l.last_seen) AS last_seen, l.room_id IS NULL AS is_new
FROM listings l FULL JOIN sighted s USING (room_id)
