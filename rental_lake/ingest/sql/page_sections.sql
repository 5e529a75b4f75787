-- uses: page_documents
WITH lists AS (
    SELECT fetch_id, room_id, 'main' AS area, root -> '$.sections[*].section' AS sections
    FROM page_documents
    UNION ALL
    SELECT fetch_id, room_id, 'overview',
        root -> '$.sbuiData.sectionConfiguration.root.sections[*].sectionData'
    FROM page_documents
)
SELECT *, area || '/' || (section ->> '$.__typename') AS section_type
FROM (
    SELECT fetch_id, room_id, area, unnest(sections) AS section,
        generate_subscripts(sections, 1) AS place
    FROM lists
)
