-- uses: refresh_targets, page_documents, flatten_calendar_days, incoming_quotes
WITH usable AS (
    SELECT 'details' AS task, room_id, fetched_at, fetch_id, 1 AS size FROM page_documents
    UNION ALL
    SELECT 'calendar', room_id, scraped_at, fetch_id, count(DISTINCT night)
    FROM flatten_calendar_days
    GROUP BY ALL
    UNION ALL
    SELECT 'quote', room_id, scraped_at, fetch_id, 1 FROM incoming_quotes
), newest AS (
    SELECT task, room_id, arg_max(size, (fetched_at, fetch_id)) AS size FROM usable GROUP BY ALL
)
SELECT market_id, count(task) AS targets, count(task) - count(size) AS unserved,
    count(size) FILTER (task = 'details') AS details,
    CAST(coalesce(sum(size) FILTER (task = 'calendar'), 0) AS BIGINT) AS calendar_nights,
    count(size) FILTER (task = 'quote') AS quotes, details + calendar_nights AS rows_written
FROM markets LEFT JOIN refresh_targets USING (market_id) LEFT JOIN newest USING (task, room_id)
GROUP BY market_id
