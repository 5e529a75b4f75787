-- uses: fetch_quarantine, review_summaries
WITH rooms AS (
    SELECT room_id, max(fetched_at) AS scraped_at
    FROM raw_fetches JOIN fetch_quarantine USING (fetch_id, kind)
    WHERE kind = 'reviews' AND verdict = 'ok'
    GROUP BY room_id
)
SELECT room_id, coalesce(review_count, 0)::INTEGER AS review_count, rating_value, rooms.scraped_at
FROM rooms LEFT JOIN review_summaries USING (room_id)
