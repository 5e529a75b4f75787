-- uses: search_result_cards, parsed_price_texts
SELECT fetch_id, result_index, item_index, room_id,
    nullif(item ->> '$.__typename', '') AS item_type,
    nullif(item ->> '$.description', '') AS description, amount, currency
FROM search_result_cards JOIN parsed_price_texts USING (fetch_id, result_index)
WHERE role = 'item'
