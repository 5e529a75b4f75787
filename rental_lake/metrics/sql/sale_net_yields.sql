-- uses: kpi_by_bedrooms, properties_for_sale
SELECT market_id, listing_ext_id, bedrooms, asking_price, revenue_year,
    revenue_year - 0.15 * revenue_year - 0.05 * revenue_year AS net_revenue_year,
    CASE WHEN asking_price > 0 THEN net_revenue_year / asking_price END AS net_yield
FROM properties_for_sale offer LEFT JOIN kpi_by_bedrooms USING (market_id, bedrooms)
QUALIFY offer.as_of = max(offer.as_of) OVER (PARTITION BY market_id, listing_ext_id)
