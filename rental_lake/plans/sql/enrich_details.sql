-- uses: flatten_listing_details
WITH cleaned AS (
    SELECT room_id, fetched_at, fetch_id, host_id, nullif(person_capacity, 0) AS person_capacity,
        room_type, nullif(value_rating, 0) AS rating_value, review_count, is_superhost, photo_count,
        amenity_count
    FROM flatten_listing_details
), newest AS (
    SELECT room_id, arg_max(COLUMNS(* EXCLUDE (room_id)), (fetched_at, fetch_id))
    FROM cleaned
    GROUP BY room_id
)
SELECT room_id, coalesce(p.host_id, l.host_id) AS host_id, bedrooms,
    coalesce(p.person_capacity, l.person_capacity) AS person_capacity,
    coalesce(room_type, property_type) AS property_type,
    coalesce(p.rating_value, l.rating_value) AS rating_value,
    coalesce(p.review_count, l.review_count) AS review_count,
    coalesce(p.is_superhost, l.is_superhost) AS is_superhost,
    coalesce(p.photo_count, l.photo_count) AS photo_count,
    coalesce(p.amenity_count, l.amenity_count) AS amenity_count,
    greatest(fetched_at, details_scraped_at) AS details_scraped_at
FROM listings l LEFT JOIN newest p USING (room_id)
