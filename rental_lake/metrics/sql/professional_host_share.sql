-- uses: host_concentration
SELECT market_id, CAST(coalesce(sum(listing_count), 0) AS BIGINT) AS hosted_listings,
    CAST(sum(if(listing_count >= 3, listing_count, 0)) AS BIGINT) AS professional_listings,
    professional_listings / nullif(hosted_listings, 0) AS professional_host_pct
FROM markets LEFT JOIN host_concentration USING (market_id)
GROUP BY market_id
