WITH marked AS (
    SELECT *, (search_price, currency) IS DISTINCT FROM lag((search_price, currency))
        OVER (PARTITION BY market_id, room_id ORDER BY as_of) AS changed
    FROM search_snapshots
), numbered AS (
    SELECT *, count_if(changed) OVER (PARTITION BY market_id, room_id ORDER BY as_of) AS period
    FROM marked
)
SELECT market_id, room_id, min(as_of) AS valid_from, lead(min(as_of)) OVER periods AS valid_to,
    search_price, currency, count(*) AS snapshot_count, lag(search_price) OVER periods AS prev_price
FROM numbered
GROUP BY market_id, room_id, period, search_price, currency
WINDOW periods AS (PARTITION BY market_id, room_id ORDER BY period)
