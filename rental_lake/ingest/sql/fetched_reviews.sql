-- uses: answered_fetches
WITH lists AS (
    SELECT *, document -> '$.data.presentation.stayProductDetailPage.reviews.reviews[*]' AS list
    FROM answered_fetches
    WHERE kind = 'reviews' AND room_id IS NOT NULL
)
SELECT room_id, review ->> '$.id' AS review_id,
    nullif(review ->> '$.reviewer.country', '') AS guest_country,
    nullif(review ->> '$.reviewer.city', '') AS guest_city,
    try_strptime(review ->> '$.createdAt', '%Y-%m-%dT%H:%M:%SZ') AS created_at,
    fetched_at AS scraped_at, TRY_CAST(review ->> '$.rating' AS DOUBLE) AS rating, fetch_id, place
FROM (SELECT *, unnest(list) AS review, generate_subscripts(list, 1) AS place FROM lists)
WHERE review_id <> ''
