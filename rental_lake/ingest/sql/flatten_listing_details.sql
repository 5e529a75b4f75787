-- uses: page_documents, page_sections, listing_amenities, listing_page_entries
WITH chosen AS (
    SELECT fetch_id,
        arg_max(section, place) FILTER (section_type = 'main/HostProfileSection') AS profile,
        arg_max(section, place) FILTER (section_type = 'overview/PdpHostOverviewDefaultSection')
            AS summary,
        arg_max(section, place) FILTER (section_type = 'main/PdpTitleSection') AS heading,
        arg_max(section, place) FILTER (section_type = 'main/PdpDescriptionSection') AS about,
        arg_max(TRY_CAST(section ->> '$.isGuestFavorite' AS BOOLEAN), place) FILTER (area = 'main')
            AS favorite
    FROM page_sections
    GROUP BY fetch_id
)
SELECT fetch_id, room_id, fetched_at,
    TRY_CAST(facts ->> '$.listingLat' AS DOUBLE) AS latitude,
    TRY_CAST(facts ->> '$.listingLng' AS DOUBLE) AS longitude,
    nullif(facts ->> '$.roomType', '') AS room_type,
    TRY_CAST(facts ->> '$.isSuperhost' AS BOOLEAN) AS is_superhost,
    TRY_CAST(facts ->> '$.homeTier' AS INT) AS home_tier,
    TRY_CAST(facts ->> '$.personCapacity' AS INT) AS person_capacity,
    TRY_CAST(facts ->> '$.visibleReviewCount' AS INT) AS review_count,
    TRY_CAST(facts ->> '$.guestSatisfactionOverall' AS DOUBLE) AS guest_satisfaction,
    TRY_CAST(facts ->> '$.accuracyRating' AS DOUBLE) AS accuracy_rating,
    TRY_CAST(facts ->> '$.checkinRating' AS DOUBLE) AS checkin_rating,
    TRY_CAST(facts ->> '$.cleanlinessRating' AS DOUBLE) AS cleanliness_rating,
    TRY_CAST(facts ->> '$.communicationRating' AS DOUBLE) AS communication_rating,
    TRY_CAST(facts ->> '$.locationRating' AS DOUBLE) AS location_rating,
    TRY_CAST(facts ->> '$.valueRating' AS DOUBLE) AS value_rating,
    nullif(if(profile IS NULL,
        summary ->> '$.hostAvatar.loggingEventData.eventData.pdpContext.hostId',
        profile ->> '$.hostAvatar.userID'), '') AS host_id,
    nullif(coalesce(profile, summary) ->> '$.title', '') AS host_name,
    nullif(heading ->> '$.title', '') AS title,
    nullif(about ->> '$.htmlDescription.htmlText', '') AS description,
    coalesce(favorite, false) AS is_guest_favorite,
    (SELECT CAST(count(*) AS INT) FROM listing_page_entries e
        WHERE e.fetch_id = d.fetch_id AND entry_kind = 'image') AS photo_count,
    (SELECT CAST(count(*) AS INT) FROM listing_amenities a WHERE a.fetch_id = d.fetch_id)
        AS amenity_count
FROM page_documents d LEFT JOIN chosen USING (fetch_id)
