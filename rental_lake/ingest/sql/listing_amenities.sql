-- uses: page_documents, page_sections
WITH shown AS (
    SELECT *, state -> '$.data.node.pdpPresentation.amenities.seeAllAmenitiesGroups[*]' AS lists
    FROM page_documents
    WHERE fetch_id IN (
        SELECT fetch_id FROM page_sections WHERE section_type = 'main/AmenitiesSection')
), grouped AS (
    SELECT fetch_id, room_id, unnest(lists) AS list, generate_subscripts(lists, 1) AS list_place
    FROM shown
), amenities AS (
    SELECT *, unnest(json_extract(list, '$.amenities[*]')) AS amenity,
        generate_subscripts(json_extract(list, '$.amenities[*]'), 1) AS place
    FROM grouped
)
SELECT fetch_id, CAST(list_place - 1 AS INT) AS group_index,
    CAST(place - 1 AS INT) AS amenity_index, room_id,
    nullif(list ->> '$.title', '') AS group_title, nullif(amenity ->> '$.title', '') AS title,
    nullif(amenity ->> '$.subtitle.text', '') AS subtitle, nullif(amenity ->> '$.icon', '') AS icon,
    TRY_CAST(amenity ->> '$.available' AS BOOLEAN) AS available
FROM amenities
