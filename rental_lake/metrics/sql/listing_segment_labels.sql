SELECT room_id, 'bedrooms' AS dimension, CAST(bedrooms AS VARCHAR) AS segment
FROM listings
WHERE bedrooms >= 0
UNION ALL
SELECT room_id, 'property_type', coalesce(property_type, 'unknown') FROM listings
