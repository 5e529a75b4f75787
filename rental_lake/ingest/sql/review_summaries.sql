-- uses: fetched_reviews
WITH newest AS (
    SELECT * FROM fetched_reviews
    QUALIFY row_number() OVER (
        PARTITION BY room_id, review_id ORDER BY scraped_at DESC, fetch_id DESC, place DESC) = 1
)
SELECT room_id, count(*) AS review_count, avg(rating) AS rating_value, max(scraped_at) AS scraped_at
FROM newest
GROUP BY room_id
