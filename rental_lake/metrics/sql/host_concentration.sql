-- uses: live_market_listings
WITH held AS (
    SELECT market_id, host_id, count(*) AS listing_count
    FROM live_market_listings
    WHERE host_id IS NOT NULL
    GROUP BY ALL
)
SELECT *, listing_count / sum(listing_count) OVER market AS supply_share,
    CAST(row_number() OVER (market ORDER BY listing_count DESC, host_id) AS INT) AS host_rank
FROM held
WINDOW market AS (PARTITION BY market_id)
