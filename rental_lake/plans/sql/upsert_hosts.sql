-- uses: flatten_listing_details, enrich_details
SELECT host_id, arg_max(host_name, (fetched_at, fetch_id)) AS name,
    arg_max(is_superhost, (fetched_at, fetch_id)) AS is_superhost, max(fetched_at) AS scraped_at,
    (SELECT nullif(count(*), 0) FROM enrich_details l WHERE l.host_id = p.host_id) AS listing_count
FROM flatten_listing_details p
WHERE host_id IS NOT NULL
GROUP BY host_id
