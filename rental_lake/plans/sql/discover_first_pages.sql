-- uses: stay_results, search_result_prices
WITH first_pages AS (
    SELECT * FROM stay_results
    WHERE kind = 'search' AND page_cursor = ''
    QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY crawl_id)
        AND row_number() OVER (PARTITION BY fetch_id ORDER BY result_index) <= 25
)
SELECT crawl_id, room_id, market_id, as_of, result_index, unit_amount AS search_price,
    room_id NOT IN (SELECT room_id FROM listings) AS is_new
FROM first_pages JOIN search_result_prices USING (fetch_id, result_index, room_id)
WHERE room_id <> 0
QUALIFY row_number() OVER (PARTITION BY crawl_id, room_id ORDER BY result_index) = 1
