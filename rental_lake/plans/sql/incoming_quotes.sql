-- uses: flatten_price_responses, answered_fetches
SELECT room_id, request.check_in, request.check_out, request.adults, request.currency,
    CAST(regexp_extract(replace(price_text, ',', ''), '[0-9]+(\.[0-9]+)?') AS DOUBLE)
        * if(replace(price_text, ',', '') LIKE '-%', -1, 1) AS total,
    total / coalesce(nullif(request.check_out - request.check_in, 0), 1) AS nightly,
    fetched_at AS scraped_at, fetch_id
FROM flatten_price_responses JOIN answered_fetches USING (fetch_id, room_id)
WHERE regexp_matches(price_text, '[0-9]')
    AND request.check_out - request.check_in + request.adults IS NOT NULL
