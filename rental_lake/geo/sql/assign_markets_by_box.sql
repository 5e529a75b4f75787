SELECT room_id, market_id,
    EXISTS (SELECT 1 FROM listing_markets k WHERE k.room_id = l.room_id
        AND k.market_id = m.market_id) AS is_linked
FROM listings l JOIN markets m
    ON latitude BETWEEN sw_lat AND ne_lat AND longitude BETWEEN sw_lng AND ne_lng
