-- uses: flatten_listing_details, listing_page_entries
WITH RECURSIVE pairs AS (
    SELECT host_id AS a, host_id AS b FROM flatten_listing_details WHERE host_id IS NOT NULL
    UNION
    SELECT unnest([host_id, detail]), unnest([detail, host_id])
    FROM flatten_listing_details JOIN listing_page_entries USING (fetch_id)
    WHERE entry_kind = 'co_host' AND host_id IS NOT NULL AND detail IS NOT NULL
), reach AS (
    SELECT a, a AS b FROM pairs
    UNION
    SELECT reach.a, pairs.b FROM reach JOIN pairs ON pairs.a = reach.b
), members AS (
    SELECT a AS host_id, min(b) AS network_id,
        (SELECT count(*) FROM listings l WHERE l.host_id = a) AS held
    FROM reach
    GROUP BY a
)
SELECT host_id, network_id, count(*) OVER network AS network_hosts,
    CAST(sum(held) OVER network AS BIGINT) AS network_listings
FROM members
WINDOW network AS (PARTITION BY network_id)
