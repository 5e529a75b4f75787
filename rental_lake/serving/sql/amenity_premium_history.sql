WITH days AS (
    SELECT DATE '2026-06-15' - CAST(range AS INT) AS day FROM range(90)
), live AS (
    SELECT DISTINCT day, m.market_id, room_id
    FROM days JOIN search_snapshots ON as_of >= day - 14 AND as_of < day
    JOIN listing_markets m USING (room_id)
), shown AS (
    SELECT day, market_id, room_id, search_price, badges
    FROM days JOIN search_snapshots ON as_of < day
    QUALIFY as_of = max(as_of) OVER (PARTITION BY day, market_id, room_id)
), amenities (amenity, keyword) AS (
    VALUES ('pool', 'pool'), ('wifi', 'wifi'), ('parking', 'parking'), ('ac', 'air conditioning')
), cases AS (
    SELECT day, market_id, amenity, CASE WHEN search_price > 0 THEN search_price END AS price,
        coalesce(contains(lower(amenities_json), keyword) OR contains(lower(badges), keyword),
            false) AS has_it
    FROM live JOIN listings USING (room_id) LEFT JOIN shown USING (day, market_id, room_id), amenities
), premiums AS (
    SELECT market_id, day, amenity, count(*) FILTER (has_it) AS listings_with,
        avg(price) FILTER (has_it) AS adr_with, avg(price) FILTER (NOT has_it) AS adr_without,
        (adr_with - adr_without) / adr_without AS adr_lift
    FROM (SELECT market_id, day, amenity FROM markets, days, amenities)
    LEFT JOIN cases USING (market_id, day, amenity)
    GROUP BY market_id, day, amenity
)
SELECT market_id, day AS as_of, amenity,
    CAST(row_number() OVER (
        PARTITION BY market_id ORDER BY day DESC, round(adr_lift, 9) DESC NULLS LAST, amenity
    ) AS INT) AS list_order,
    listings_with, adr_with, adr_without, adr_lift
FROM premiums
