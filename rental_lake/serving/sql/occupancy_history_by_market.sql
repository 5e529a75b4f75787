-- uses: night_history
SELECT room_id, night, market_id, h.* EXCLUDE (room_id, night)
FROM night_history h LEFT JOIN listing_markets USING (room_id)
