SELECT market_id, time_bucket(INTERVAL 6 HOUR, as_of) AS period_start, count(*) AS snapshots,
    count(DISTINCT room_id) AS rooms, count(price) AS priced, avg(price) AS mean_price,
    min(price) AS min_price, max(price) AS max_price
FROM (SELECT *, CASE WHEN search_price > 0 THEN search_price END AS price FROM search_snapshots)
GROUP BY ALL
