-- uses: calendars_by_day
WITH last_runs AS (
    SELECT *, strftime(night, '%Y-%m') AS year_month
    FROM calendars_by_day SEMI JOIN markets USING (market_id)
    QUALIFY day = max(day) OVER (PARTITION BY market_id, strftime(night, '%Y-%m'))
), usual_prices AS (
    SELECT day, market_id, room_id, avg(search_price) AS usual
    FROM (SELECT DISTINCT day FROM last_runs) JOIN search_snapshots ON as_of < day
    GROUP BY ALL
)
SELECT market_id, year_month,
    CAST(row_number() OVER (PARTITION BY market_id ORDER BY year_month) AS INT) AS month_order,
    day AS as_of, avg(CAST(NOT available AS INT)) AS occupancy_est,
    avg(coalesce(price, usual)) AS adr, count(*) AS listing_nights
FROM last_runs LEFT JOIN usual_prices USING (day, market_id, room_id)
GROUP BY market_id, year_month, day
