-- uses: page_documents, listing_page_entries
WITH newest AS (
    SELECT room_id, arg_max(fetch_id, (fetched_at, fetch_id)) AS fetch_id
    FROM page_documents
    GROUP BY room_id
), items AS (
    SELECT fetch_id, entry_index,
        string_split(CASE lower(label)
            WHEN 'studio' THEN '0 bedrooms' WHEN 'half-bath' THEN '0.5 baths' ELSE lower(label)
        END, ' ') AS words,
        TRY_CAST(regexp_extract(words[1], '^([0-9]+(\.[0-9]+)?)\+?$', 1) AS DOUBLE) AS number,
        words[-1] AS unit
    FROM listing_page_entries
    WHERE entry_kind = 'overview'
)
SELECT room_id, fetch_id,
    arg_min(number, entry_index) FILTER (unit IN ('guest', 'guests')) AS guests,
    arg_min(number, entry_index) FILTER (unit IN ('bedroom', 'bedrooms')) AS bedrooms,
    arg_min(number, entry_index) FILTER (unit IN ('bed', 'beds')) AS beds,
    arg_min(number, entry_index) FILTER (unit IN ('bath', 'baths', 'bathroom', 'bathrooms'))
        AS bathrooms
FROM newest LEFT JOIN items USING (fetch_id)
GROUP BY ALL
