-- uses: incoming_quotes
WITH winners AS (
    SELECT * EXCLUDE (fetch_id)
    FROM (SELECT * FROM price_quotes UNION ALL BY NAME SELECT * FROM incoming_quotes)
    QUALIFY row_number() OVER (PARTITION BY room_id, check_in, check_out, adults
        ORDER BY scraped_at DESC NULLS LAST, fetch_id DESC NULLS LAST) = 1
)
SELECT w.* REPLACE (if(q.room_id IS NULL, w.currency, q.currency) AS currency)
FROM winners w LEFT JOIN price_quotes q USING (room_id, check_in, check_out, adults)
