-- uses: sightings
SELECT DISTINCT *, false AS is_new FROM listing_markets
UNION ALL
SELECT *, true FROM (SELECT room_id, market_id FROM sightings EXCEPT SELECT * FROM listing_markets)
