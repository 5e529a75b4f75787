-- uses: answered_fetches
WITH lists AS (
    SELECT *, document -> '$.data.merlin.pdpAvailabilityCalendar.calendarMonths[*].days[*]' AS list
    FROM answered_fetches
    WHERE kind = 'calendar' AND room_id IS NOT NULL
), entries AS (
    SELECT fetch_id, room_id, fetched_at, unnest(list) AS entry,
        CAST(generate_subscripts(list, 1) - 1 AS INT) AS entry_index
    FROM lists
), chosen AS (
    SELECT *, coalesce(nullif(entry ->> '$.calendarDate', ''), entry ->> '$.date') AS night_text,
        if(coalesce(CAST(json_extract(entry, '$.price.amount') AS VARCHAR), 'null')
                IN ('null', '""', '0', '0.0'),
            entry ->> '$.price.localPrice', entry ->> '$.price.amount') AS price_text
    FROM entries
)
SELECT fetch_id, entry_index, room_id, TRY_CAST(night_text AS DATE) AS night,
    coalesce(TRY_CAST(entry ->> '$.available' AS BOOLEAN),
        (entry ->> '$.availability') = 'available', false) AS available,
    TRY_CAST(regexp_extract(price_text, '^-?[0-9]+(\.[0-9]+)?$') AS DOUBLE) AS price,
    nullif(entry ->> '$.price.currency', '') AS currency, fetched_at AS scraped_at
FROM chosen
WHERE regexp_full_match(night_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND night IS NOT NULL
