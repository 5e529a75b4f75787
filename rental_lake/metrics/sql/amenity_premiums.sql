-- uses: live_market_listings
WITH shown AS (
    SELECT * FROM search_snapshots QUALIFY as_of = max(as_of) OVER (PARTITION BY market_id, room_id)
), cases AS (
    SELECT market_id, amenity, CASE WHEN search_price > 0 THEN search_price END AS price,
        if(amenity = 'ac', 'air conditioning', amenity) AS keyword,
        coalesce(contains(lower(amenities_json), keyword) OR contains(lower(badges), keyword),
            false) AS has_it
    FROM (SELECT market_id, unnest(['pool', 'wifi', 'parking', 'ac']) AS amenity FROM markets)
    LEFT JOIN live_market_listings USING (market_id)
    LEFT JOIN shown USING (market_id, room_id)
)
SELECT DATE '2026-06-15' AS as_of, market_id, amenity, count(*) FILTER (has_it) AS listings_with,
    avg(price) FILTER (has_it) AS adr_with, avg(price) FILTER (NOT has_it) AS adr_without,
    (adr_with - adr_without) / adr_without AS adr_lift
FROM cases
GROUP BY market_id, amenity
