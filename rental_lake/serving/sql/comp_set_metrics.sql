SELECT comp_set_id, room_id, comp_set_name, market_id, title, bedrooms, rating_value, review_count,
    last_seen
FROM comp_set_members LEFT JOIN listings USING (room_id)
