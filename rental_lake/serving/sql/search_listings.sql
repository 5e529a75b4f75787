-- uses: newest_snapshots
SELECT room_id, title, latitude, longitude, bedrooms, beds, bathrooms, price
FROM listings JOIN (SELECT room_id, search_price AS price FROM newest_snapshots) USING (room_id)
WHERE latitude BETWEEN 10 AND 26 AND longitude BETWEEN 73 AND 88
    AND property_type = 'Entire home/apt' AND price BETWEEN 1500 AND 12000
    AND bedrooms >= 2 AND beds >= 2
    AND contains(lower(amenities_json), 'wifi') AND contains(lower(amenities_json), 'parking')
