-- uses: answered_fetches
WITH listed AS (
    SELECT *, CASE kind
        WHEN 'search' THEN document -> '$.data.presentation.staysSearch.results.searchResults[*]'
        WHEN 'map' THEN document -> '$.data.presentation.staysSearch.mapResults.mapSearchResults[*]'
    END AS results
    FROM answered_fetches
), elements AS (
    SELECT fetch_id, kind, crawl_id, page_cursor, market_id, crawl_started_at AS as_of,
        document -> '$.data.presentation.staysSearch.mapResults.staysInViewport[*]' AS viewport,
        unnest(results) AS result, CAST(generate_subscripts(results, 1) - 1 AS INT) AS result_index
    FROM listed
), stays AS (
    SELECT *,
        regexp_replace(result ->> '$.demandStayListing.id', '[^A-Za-z0-9+/=]', '', 'g') AS coded_id,
        viewport[result_index + 1] ->> '$.listingId' AS listed_id,
        string_split(result ->> '$.avgRatingLocalized', ' ') AS words,
        CASE WHEN len(words) = 2 AND regexp_full_match(words[1], '[0-9]+([.,][0-9]+)?')
            THEN TRY_CAST(regexp_extract(words[2], '[0-9]+') AS INT) END AS reviews
    FROM elements
    WHERE (result ->> '$.__typename') = 'StaySearchResult'
        AND coalesce(result ->> '$.structuredDisplayPrice.secondaryLine.price', '')
            NOT LIKE '% % % %'
)
SELECT fetch_id, result_index, kind, crawl_id, page_cursor, market_id, as_of,
    coalesce(TRY_CAST(CASE
        WHEN kind = 'search' THEN regexp_extract(try(decode(from_base64(coded_id))), '[0-9]+$')
        WHEN regexp_full_match(listed_id, '[0-9]+') THEN listed_id
    END AS BIGINT), 0) AS room_id,
    nullif(result ->> '$.title', '') AS title,
    nullif(
        result ->> '$.demandStayListing.description.name.localizedStringWithTranslationPreference',
        '') AS name,
    CASE WHEN reviews IS NULL THEN 0 ELSE CAST(replace(words[1], ',', '.') AS DOUBLE) END
        AS rating_value,
    coalesce(reviews, 0) AS review_count,
    TRY_CAST(result ->> '$.demandStayListing.location.coordinate.latitude' AS DOUBLE) AS latitude,
    TRY_CAST(result ->> '$.demandStayListing.location.coordinate.longitude' AS DOUBLE) AS longitude,
    [coalesce(badge ->> '$.loggingContext.badgeType', '') FOR badge IN
        if(kind = 'map', (result -> '$.formattedBadges[*]'), (result -> '$.badges[*]'))] AS badges,
    [coalesce(image ->> '$.picture', '') FOR image IN
        json_extract(result, '$.contextualPictures[*]')] AS images,
    result -> '$.structuredDisplayPrice' AS display_price
FROM stays
