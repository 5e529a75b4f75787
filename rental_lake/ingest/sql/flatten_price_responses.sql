-- uses: answered_fetches
WITH sidebars AS (
    SELECT fetch_id, room_id,
        [s FOR s IN
            json_extract(document, '$.data.presentation.stayProductDetailPage.sections.sections[*]')
            IF (s ->> '$.sectionId') = 'BOOK_IT_SIDEBAR'][1] AS sidebar,
        nullif(sidebar ->> '$.section.localizedUnavailabilityMessage', '') AS message,
        CASE WHEN message IS NULL THEN sidebar -> '$.section.structuredDisplayPrice' END AS price
    FROM answered_fetches
    WHERE kind = 'price' AND room_id IS NOT NULL
), items AS (
    SELECT fetch_id, unnest(list) AS item, generate_subscripts(list, 1) AS place
    FROM (SELECT *, price -> '$.explanationData.priceDetails[*].items[*]' AS list FROM sidebars)
), lines AS (
    SELECT fetch_id, item ->> '$.description' AS description,
        arg_max_null(item ->> '$.priceString', place) AS price_string
    FROM items
    WHERE description <> ''
    GROUP BY ALL
), explained AS (
    SELECT fetch_id, list(struct_pack(description, price_string) ORDER BY description) AS details
    FROM lines
    GROUP BY fetch_id
), texts AS (
    SELECT *, nullif(price ->> '$.primaryLine.discountedPrice', '') AS discounted_price,
        nullif(price ->> '$.primaryLine.originalPrice', '') AS original_price
    FROM sidebars
)
SELECT fetch_id, room_id,
    if(sidebar IS NULL, 'no_section', if(message IS NULL, 'offered', 'unavailable')) AS outcome,
    message, coalesce(discounted_price, original_price) AS price_text, discounted_price,
    original_price, nullif(price ->> '$.primaryLine.qualifier', '') AS qualifier,
    coalesce(details, []) AS details
FROM texts LEFT JOIN explained USING (fetch_id)
