-- uses: newest_snapshots, stay_results
WITH crawls AS (
    SELECT crawl_id, arg_min(market_id, fetch_id) AS market_id,
        string_split(regexp_extract(arg_min(url, fetch_id), '^[^?#]*\?([^#]*)', 1), '&') AS pairs
    FROM raw_fetches WHERE kind = 'search' GROUP BY crawl_id
), filters AS (
    SELECT crawl_id, place,
        regexp_replace(url_decode(split_part(pair, '=', 1)), '\[\]$', '') AS name,
        url_decode(replace(regexp_extract(pair, '=(.*)', 1), '+', ' ')) AS value
    FROM (SELECT crawl_id, unnest(pairs) AS pair, generate_subscripts(pairs, 1) AS place FROM crawls)
    WHERE value <> ''
), bounds AS (
    SELECT crawl_id, map(list(name), list(TRY_CAST(value AS DOUBLE))) AS bound
    FROM (SELECT crawl_id, name, arg_min(value, place) AS value FROM filters GROUP BY ALL)
    WHERE regexp_full_match(value, '-?[0-9]+(\.[0-9]+)?')
        AND (name IN ('sw_lat', 'sw_lng', 'ne_lat', 'ne_lng') OR TRY_CAST(value AS DOUBLE) > 0)
    GROUP BY crawl_id
), types AS (
    SELECT crawl_id, list(value) AS room_types FROM filters WHERE name = 'room_types' GROUP BY ALL
), matches AS (
    SELECT crawl_id, room_id
    FROM crawls LEFT JOIN bounds USING (crawl_id) LEFT JOIN types USING (crawl_id),
        listings LEFT JOIN (SELECT room_id, search_price FROM newest_snapshots) USING (room_id)
    WHERE (bound['sw_lat'] IS NULL OR latitude >= bound['sw_lat'])
        AND (bound['ne_lat'] IS NULL OR latitude <= bound['ne_lat'])
        AND (bound['sw_lng'] IS NULL OR longitude >= bound['sw_lng'])
        AND (bound['ne_lng'] IS NULL OR longitude <= bound['ne_lng'])
        AND (bound['price_min'] IS NULL OR search_price >= bound['price_min'])
        AND (bound['price_max'] IS NULL OR search_price <= bound['price_max'])
        AND (bound['min_bedrooms'] IS NULL OR bedrooms >= bound['min_bedrooms'])
        AND (bound['min_beds'] IS NULL OR beds >= bound['min_beds'])
        AND (bound['min_bathrooms'] IS NULL OR bathrooms >= bound['min_bathrooms'])
        AND (bound['adults'] IS NULL OR person_capacity >= bound['adults'])
        AND (room_types IS NULL OR list_contains(room_types, property_type))
), shown AS (
    SELECT DISTINCT crawl_id, room_id FROM stay_results WHERE kind = 'search' AND room_id <> 0
)
SELECT crawl_id, market_id, count(is_match) AS matching_listings, count(is_shown) AS rooms_found,
    count(*) FILTER (is_match AND is_shown) AS matches_found,
    matches_found / nullif(matching_listings, 0) AS coverage
FROM crawls LEFT JOIN (
    SELECT * FROM (SELECT *, true AS is_match FROM matches)
    FULL JOIN (SELECT *, true AS is_shown FROM shown) USING (crawl_id, room_id)
) USING (crawl_id)
GROUP BY crawl_id, market_id
