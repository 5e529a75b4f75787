WITH seen AS (
    SELECT *, min(as_of) OVER (PARTITION BY market_id, room_id) AS entered FROM search_snapshots
), counts AS (
    SELECT market_id, strftime(entered, '%Y-%m') AS cohort_month,
        CAST(date_diff('month', entered, as_of) AS INT) AS months_since,
        count(DISTINCT room_id) AS rooms_seen
    FROM seen
    GROUP BY ALL
)
SELECT c.*, f.rooms_seen AS cohort_size, c.rooms_seen / f.rooms_seen AS retention
FROM counts c JOIN counts f USING (market_id, cohort_month)
WHERE f.months_since = 0
