-- uses: daily_observations, night_history
WITH days AS (
    SELECT DATE '2026-06-15' - CAST(range AS INT) AS day FROM range(90)
), linked AS (
    SELECT market_id, room_id, first_seen FROM listing_markets JOIN listings USING (room_id)
), live AS (
    SELECT day, l.market_id, count(DISTINCT room_id) AS rooms
    FROM days JOIN search_snapshots ON as_of >= day - 14 AND as_of < day
    JOIN linked l USING (room_id)
    GROUP BY ALL
), entered AS (
    SELECT day, market_id, count(*) FILTER (first_seen >= day - 7) AS in_week, count(*) AS in_month
    FROM days JOIN linked ON first_seen >= day - 30 AND first_seen < day
    GROUP BY ALL
), quoted AS (
    SELECT day, market_id, avg(nightly) FILTER (nightly > 0) AS rate
    FROM days JOIN price_quotes ON scraped_at >= day - 30 AND scraped_at < day
    JOIN listing_markets USING (room_id)
    GROUP BY ALL
), searched AS (
    SELECT day, market_id, avg(search_price) FILTER (search_price > 0) AS rate
    FROM days JOIN search_snapshots ON as_of >= day - 30 AND as_of < day
    GROUP BY ALL
), nights_then AS (
    SELECT day, room_id, night, arg_max(available, as_of) AS was_open
    FROM days JOIN daily_observations ON as_of < day AND night < day AND night >= day - 365
    GROUP BY ALL
), past AS (
    SELECT day, market_id, avg(if(became_unavailable_on < day, 1, 0)) AS share
    FROM nights_then JOIN night_history USING (room_id, night) JOIN listing_markets USING (room_id)
    WHERE was_open OR became_unavailable_on < day
    GROUP BY ALL
), scrapes_then AS (
    SELECT day, room_id, max(scraped_at) AS scraped_at
    FROM days JOIN (SELECT DISTINCT room_id, scraped_at FROM calendar_scrapes) ON scraped_at < day
    GROUP BY ALL
), ahead AS (
    SELECT day, market_id, avg(CAST(NOT available AS INT)) AS share
    FROM scrapes_then
    JOIN daily_observations USING (room_id, scraped_at)
    JOIN listing_markets USING (room_id)
    WHERE night - day BETWEEN 0 AND 29
    GROUP BY ALL
)
SELECT day AS as_of, market_id, coalesce(rooms, 0) AS active_listings_live,
    coalesce(in_week, 0) AS new_listings_7d, coalesce(in_month, 0) AS new_listings_30d,
    coalesce(quoted.rate, searched.rate) AS adr, coalesce(past.share, ahead.share) AS occupancy_est,
    adr * occupancy_est * 30 AS revenue_mo
FROM (SELECT market_id, unnest((SELECT list(day) FROM days)) AS day FROM markets)
LEFT JOIN live USING (day, market_id)
LEFT JOIN entered USING (day, market_id)
LEFT JOIN quoted USING (day, market_id)
LEFT JOIN searched USING (day, market_id)
LEFT JOIN past USING (day, market_id)
LEFT JOIN ahead USING (day, market_id)
