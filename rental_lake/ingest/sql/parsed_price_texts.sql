-- uses: stay_results
WITH lines AS (
    SELECT fetch_id, result_index,
        flatten([json_extract(detail, '$.items[*]') FOR detail IN
            json_extract(display_price, '$.explanationData.priceDetails[*]')]) AS items,
        nullif(display_price ->> '$.primaryLine.originalPrice', '') AS original,
        nullif(display_price ->> '$.primaryLine.price', '') AS plain,
        nullif(display_price ->> '$.primaryLine.discountedPrice', '') AS discounted,
        string_split(coalesce(display_price ->> '$.secondaryLine.price', ''), ' ') AS total_words
    FROM stay_results
), texts AS (
    SELECT fetch_id, result_index, 'unit' AS role, coalesce(original, plain) AS text FROM lines
    UNION ALL BY NAME
    SELECT fetch_id, result_index, 'discounted' AS role, discounted AS text FROM lines
    UNION ALL BY NAME
    SELECT fetch_id, result_index, 'total' AS role,
        coalesce(array_to_string(array_pop_back(total_words), ''), '') AS text
    FROM lines
    UNION ALL BY NAME
    SELECT *, 'item' AS role, coalesce(item ->> '$.priceString', '') AS text
    FROM (
        SELECT fetch_id, result_index, unnest(items) AS item,
            CAST(generate_subscripts(items, 1) - 1 AS INT) AS item_index
        FROM lines
    )
), numbers AS (
    SELECT *, replace(text, ',', '') AS bare, regexp_extract(bare, '[0-9]+(\.[0-9]+)?') AS number
    FROM texts
    WHERE text IS NOT NULL
)
SELECT fetch_id, result_index, role, item_index, item,
    if(number = '', 0, TRY_CAST(number AS DOUBLE) * if(bare LIKE '-%', -1, 1)) AS amount,
    if(number = '', '', replace(replace(replace(bare, number, ''), ' ', ''), '-', '')) AS currency
FROM numbers
