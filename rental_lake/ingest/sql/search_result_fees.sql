-- uses: search_result_cards, search_price_breakdown
WITH lines AS (
    SELECT * EXCLUDE (room_id),
        item_type = 'DefaultExplanationLineItem' AND description = 'Cleaning fee' AS cleaning,
        item_type = 'DefaultExplanationLineItem' AND description = 'Service fee' AS service,
        item_type = 'DiscountedExplanationLineItem' AND description = 'Long stay discount' AS long
    FROM search_price_breakdown
)
SELECT fetch_id, result_index, room_id,
    arg_max(amount, item_index) FILTER (cleaning) AS cleaning_fee,
    arg_max(currency, item_index) FILTER (cleaning) AS cleaning_currency,
    arg_max(amount, item_index) FILTER (service) AS service_fee,
    arg_max(currency, item_index) FILTER (service) AS service_currency,
    arg_max(amount, item_index) FILTER (long) AS long_stay_discount,
    arg_max(currency, item_index) FILTER (long) AS discount_currency
FROM search_result_cards LEFT JOIN lines USING (fetch_id, result_index)
GROUP BY ALL
