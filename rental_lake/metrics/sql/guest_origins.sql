WITH countries AS (
    SELECT market_id, guest_country AS country, count(*) AS reviews
    FROM review_guests JOIN listing_markets USING (room_id)
    WHERE guest_country <> ''
    GROUP BY ALL
)
SELECT market_id, CAST(coalesce(sum(reviews), 0) AS BIGINT) AS reviews_with_country,
    first(country ORDER BY reviews DESC, country) AS top_guest_origin,
    sum(if(lower(country) IN ('india', 'in'), 0, reviews)) / sum(reviews) AS intl_guest_pct
FROM markets LEFT JOIN countries USING (market_id)
GROUP BY market_id
