SELECT * FROM listings JOIN listing_markets USING (room_id) WHERE last_seen >= DATE '2026-06-01'
