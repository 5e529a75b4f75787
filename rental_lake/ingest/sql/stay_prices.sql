-- uses: stay_results, parsed_price_texts
SELECT fetch_id, result_index, kind, room_id,
    max(amount) FILTER (role = 'unit') AS unit_amount,
    max(currency) FILTER (role = 'unit') AS unit_currency,
    max(amount) FILTER (role = 'discounted') AS discounted_amount,
    max(nullif(display_price ->> '$.primaryLine.qualifier', '')) AS qualifier,
    max(amount) FILTER (role = 'total') AS total_amount,
    max(currency) FILTER (role = 'total') AS total_currency
FROM stay_results JOIN parsed_price_texts USING (fetch_id, result_index)
GROUP BY ALL
