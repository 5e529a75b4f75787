-- uses: live_market_listings, listing_segment_labels, current_calendars
WITH members AS (
    SELECT market_id, room_id, dimension, segment
    FROM live_market_listings JOIN listing_segment_labels USING (room_id)
    SEMI JOIN markets USING (market_id)
), rates AS (
    SELECT market_id, dimension, segment, avg(search_price) AS adr
    FROM members JOIN search_snapshots USING (market_id, room_id)
    WHERE search_price > 0 AND as_of >= DATE '2026-05-16'
    GROUP BY ALL
), nights AS (
    SELECT market_id, dimension, segment, avg(CAST(NOT available AS INT)) AS occupancy_est
    FROM members JOIN current_calendars USING (room_id)
    WHERE DATE '2026-06-15' - night BETWEEN 1 AND 365
    GROUP BY ALL
)
SELECT DATE '2026-06-15' AS as_of, *, adr * occupancy_est AS revpar, revpar * 30 AS revenue_mo,
    revpar * 365 AS revenue_year
FROM (SELECT market_id, dimension, segment, count(*) AS listing_count FROM members GROUP BY ALL)
LEFT JOIN rates USING (market_id, dimension, segment)
LEFT JOIN nights USING (market_id, dimension, segment)
