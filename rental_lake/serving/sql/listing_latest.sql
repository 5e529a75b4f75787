-- uses: listing_geohashes, newest_snapshots
SELECT room_id, l.title, name, l.latitude, l.longitude, geohash,
    l.* EXCLUDE (room_id, title, name, latitude, longitude, amenities_json),
    search_price AS last_search_price, currency AS last_search_currency, as_of AS last_search_as_of
FROM listings l JOIN listing_geohashes USING (room_id) LEFT JOIN newest_snapshots USING (room_id)
