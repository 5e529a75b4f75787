-- uses: extract_page_state
WITH roots (kind, root) AS (VALUES
    ('search', '$.data.presentation.staysSearch.results'),
    ('map', '$.data.presentation.staysSearch.mapResults'),
    ('details', '$.niobeClientData[0][1].data.presentation.stayProductDetailPage.sections'),
    ('calendar', '$.data.merlin.pdpAvailabilityCalendar'),
    ('price', '$.data.presentation.stayProductDetailPage.sections'),
    ('reviews', '$.data.presentation.stayProductDetailPage.reviews')
), fetches AS (
    SELECT f.*, root, if(kind = 'details', state_text, body) AS json_text
    FROM (SELECT *, count(*) AS deliveries FROM raw_fetches GROUP BY ALL) f
    LEFT JOIN extract_page_state USING (fetch_id)
    LEFT JOIN roots USING (kind)
)
SELECT fetch_id, kind, market_id, deliveries,
    CASE
        WHEN root IS NULL THEN 'unknown_kind'
        WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN room_id IS NULL AND kind NOT IN ('search', 'map') THEN 'no_room'
        WHEN coalesce(body, '') = '' THEN 'empty_body'
        WHEN json_text IS NULL THEN 'no_state'
        WHEN NOT json_valid(json_text) THEN 'bad_json'
        WHEN coalesce(json_type(json_text, root), 'NULL') = 'NULL' THEN 'no_root'
        ELSE 'ok'
    END AS verdict
FROM fetches
