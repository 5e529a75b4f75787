SELECT market_id, CAST(scraped_at AS DATE) AS as_of, CAST(sum(copies) AS BIGINT) AS rows_received,
    count(*) AS distinct_rows, count(DISTINCT room_id) AS rooms,
    count(DISTINCT (room_id, scraped_at)) AS scrapes,
    count(*) FILTER (received_at > scraped_at + INTERVAL 24 HOUR) AS late_rows,
    count(*) FILTER (price IS NULL OR price <= 0) AS unpriced_rows
FROM (SELECT *, count(*) AS copies FROM calendar_scrapes GROUP BY ALL)
GROUP BY ALL
