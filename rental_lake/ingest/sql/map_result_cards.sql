-- uses: stay_results, stay_prices
SELECT fetch_id, result_index, market_id, room_id, title, name, rating_value, review_count,
    latitude, longitude, badges, unit_amount, unit_currency, discounted_amount, total_amount
FROM stay_results JOIN stay_prices USING (fetch_id, result_index, kind, room_id)
WHERE kind = 'map'
