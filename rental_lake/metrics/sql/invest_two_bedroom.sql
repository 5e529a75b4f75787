-- uses: kpi_by_bedrooms
WITH newest AS (
    SELECT * FROM property_feeds
    WHERE bedrooms = 2 AND as_of IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY feed, market_id ORDER BY as_of DESC, record_id DESC) = 1
)
SELECT market_id, name, regulation, listing_count, adr, occupancy_est, revpar, revenue_mo,
    revenue_year, bought.amount AS property_price_2bd,
    CASE WHEN bought.amount > 0 THEN revenue_year / bought.amount END AS gross_yield,
    let.amount AS ltr_rent_mo_2bd, revenue_mo - let.amount AS rent_gap_mo,
    bought.source AS property_price_source, let.source AS ltr_source
FROM markets
LEFT JOIN (SELECT * FROM kpi_by_bedrooms WHERE bedrooms = 2) USING (market_id)
LEFT JOIN (SELECT * FROM newest WHERE feed = 'price_comp') bought USING (market_id)
LEFT JOIN (SELECT * FROM newest WHERE feed = 'rent') let USING (market_id)
WHERE active
