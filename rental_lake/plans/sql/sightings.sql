-- uses: search_result_cards, search_result_prices
-- Badges are taken to be ASCII here.
SELECT as_of, market_id, room_id, unit_amount AS search_price,
    coalesce(nullif(unit_currency, ''), 'INR') AS currency, qualifier AS price_qualifier,
    nullif(rating_value, 0) AS rating_value, review_count, latitude, longitude,
    coalesce(title, name) AS title,
    concat('[', array_to_string([CAST(to_json(b) AS VARCHAR) FOR b IN badges], ', '), ']')
        AS badges,
    name
FROM search_result_cards JOIN search_result_prices USING (fetch_id, result_index, room_id)
WHERE room_id <> 0
QUALIFY row_number() OVER (
    PARTITION BY as_of, market_id, room_id ORDER BY fetch_id, result_index) = 1
