-- uses: extract_page_state
WITH documents AS (
    SELECT fetch_id, room_id, fetched_at,
        CAST(CASE WHEN is_valid THEN state_text END AS JSON) -> '$.niobeClientData[0][1]' AS state,
        state -> '$.data.presentation.stayProductDetailPage.sections' AS root,
        root -> '$.metadata.loggingContext.eventDataLogging' AS facts
    FROM extract_page_state JOIN (SELECT DISTINCT fetch_id, fetched_at FROM raw_fetches)
        USING (fetch_id)
)
SELECT * FROM documents WHERE room_id IS NOT NULL AND json_type(facts) = 'OBJECT'
