-- uses: kpi_by_bedrooms, load_property_feeds
SELECT market_id, listing_ext_id, offer.as_of, bedrooms, amount AS asking_price, url, source,
    name AS market_name, if(bedrooms = 2, revenue_year, NULL) AS est_revenue_year_2bd
FROM load_property_feeds offer
JOIN markets USING (market_id)
LEFT JOIN kpi_by_bedrooms USING (market_id, bedrooms)
WHERE feed = 'sale'
