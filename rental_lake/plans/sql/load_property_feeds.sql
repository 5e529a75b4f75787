WITH records AS (
    SELECT *, if(feed = 'sale', listing_ext_id, CAST(bedrooms AS VARCHAR)) AS item
    FROM property_feeds
)
SELECT * EXCLUDE (item) REPLACE (coalesce(currency, 'INR') AS currency)
FROM records
WHERE feed IN ('sale', 'price_comp', 'rent')
    AND market_id IS NOT NULL AND as_of IS NOT NULL AND item IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY feed, market_id, item, as_of ORDER BY record_id DESC) = 1
