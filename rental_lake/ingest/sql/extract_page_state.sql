WITH states AS (
    SELECT fetch_id, room_id,
        trim(regexp_replace(
            regexp_extract_all(
                body, '(?s)<script[^>]*\sid=["'']data-deferred-state-0["''][^>]*>(.*?)</script>', 1
            )[1],
            '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ') AS state_text,
        regexp_extract_all(body, '"language":"([^"]*)"', 1)[1] AS language,
        CAST(CASE WHEN json_valid(state_text) THEN state_text END AS JSON) AS state
    FROM (SELECT DISTINCT * FROM raw_fetches)
    WHERE kind = 'details' AND http_status = 200
)
SELECT fetch_id, room_id, state_text, state IS NOT NULL AS is_valid, language,
    state ->> '$.niobeClientData[0][1].variables.id' AS product_id,
    state ->> '$.niobeClientData[0][1].variables.pdpSectionsRequest.p3ImpressionId' AS impression_id
FROM states
