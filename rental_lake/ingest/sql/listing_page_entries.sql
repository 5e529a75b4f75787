-- uses: page_sections
WITH kinds (section_type, entry_kind, list_path, label_path, detail_path) AS (VALUES
    ('main/HostProfileSection', 'co_host', '$.additionalHosts', '$.name', '$.id'),
    ('main/PhotoTourModalSection', 'image', '$.mediaItems', '$.accessibilityLabel', '$.baseUrl'),
    ('main/PdpHighlightsSection', 'highlight', '$.highlights', '$.title', '$.subtitle'),
    ('main/LocationSection', 'location', '$.seeAllLocationDetails', '$.title',
        '$.content.htmlText'),
    ('overview/PdpOverviewV2Section', 'overview', '$.overviewItems', '$.title', NULL),
    ('main/PoliciesSection', 'rule_group', '$.houseRulesSections', '$.title', NULL)
), lists AS (
    SELECT *, json_extract(json_extract(section, list_path), '$[*]') AS list
    FROM page_sections JOIN kinds USING (section_type)
), elements AS (
    SELECT *, unnest(list) AS element, generate_subscripts(list, 1) AS element_place FROM lists
), rules AS (
    SELECT *, unnest(json_extract(element, '$.items[*]')) AS item,
        generate_subscripts(json_extract(element, '$.items[*]'), 1) AS item_place
    FROM elements
    WHERE entry_kind = 'rule_group'
), entries AS (
    SELECT fetch_id, room_id, [place, element_place] AS places, element ->> label_path AS label,
        entry_kind, element ->> detail_path AS detail
    FROM elements
    WHERE entry_kind <> 'rule_group'
    UNION ALL
    SELECT fetch_id, room_id, [place, element_place, item_place], element ->> label_path,
        if((item ->> '$.title') = 'Additional rules', 'additional_rules', 'house_rule') AS kind,
        item ->> if(kind = 'house_rule', '$.title', '$.html.htmlText')
    FROM rules
)
SELECT fetch_id, entry_kind,
    CAST(row_number() OVER (PARTITION BY fetch_id, entry_kind ORDER BY places) - 1 AS INT)
        AS entry_index,
    room_id, nullif(label, '') AS label, nullif(detail, '') AS detail
FROM entries
