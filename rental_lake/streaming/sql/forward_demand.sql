-- uses: calendar_forward_90d
SELECT market_id, night, count(*) AS rooms, count(*) FILTER (NOT available) AS blocked_rooms,
    blocked_rooms / rooms AS blocked_pct
FROM calendar_forward_90d JOIN listing_markets USING (room_id)
GROUP BY market_id, night
