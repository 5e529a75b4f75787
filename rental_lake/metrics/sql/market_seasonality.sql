-- uses: current_calendars
SELECT market_id, strftime(night, '%Y-%m') AS year_month,
    avg(CAST(NOT available AS INT)) AS occupancy_est, avg(coalesce(price, usual)) AS adr,
    count(*) AS listing_nights
FROM current_calendars
JOIN listing_markets USING (room_id)
JOIN markets USING (market_id)
LEFT JOIN (SELECT market_id, room_id, avg(search_price) AS usual FROM search_snapshots GROUP BY ALL)
    USING (market_id, room_id)
GROUP BY ALL
