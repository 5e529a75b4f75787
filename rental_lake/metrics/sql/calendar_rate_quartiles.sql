WITH prices AS (
    SELECT m.market_id, unnest([strftime(night, '%Y-%m'), 'all']) AS year_month, price
    FROM (SELECT DISTINCT * FROM calendar_scrapes) JOIN listing_markets m USING (room_id)
    WHERE price > 0
)
SELECT market_id, year_month, count(*) AS price_count, quantile_disc(price, 0.25) AS p25,
    quantile_disc(price, 0.5) AS p50, quantile_disc(price, 0.75) AS p75
FROM prices
GROUP BY ALL
