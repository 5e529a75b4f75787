-- uses: stay_results
SELECT * EXCLUDE (kind, crawl_id, page_cursor, display_price)
FROM stay_results
WHERE kind = 'search'
