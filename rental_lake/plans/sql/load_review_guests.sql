-- uses: fetched_reviews
SELECT * EXCLUDE (rating, fetch_id, place)
FROM (SELECT * FROM review_guests UNION ALL BY NAME SELECT * FROM fetched_reviews)
QUALIFY row_number() OVER (PARTITION BY room_id, review_id
    ORDER BY scraped_at DESC NULLS LAST, fetch_id DESC NULLS LAST, place DESC) = 1
