WITH quoted AS (
    SELECT market_id, nightly AS rate, 'quotes' AS adr_source
    FROM price_quotes JOIN listing_markets USING (room_id)
    WHERE nightly > 0 AND scraped_at >= DATE '2026-05-16'
), rates AS (
    SELECT * FROM quoted
    UNION ALL
    SELECT market_id, search_price, 'search'
    FROM search_snapshots ANTI JOIN quoted USING (market_id)
    WHERE search_price > 0 AND as_of >= DATE '2026-05-16'
)
SELECT market_id, avg(rate) AS adr, quantile_cont(rate, 0.25) AS adr_p25,
    quantile_cont(rate, 0.5) AS adr_p50, quantile_cont(rate, 0.75) AS adr_p75, adr_source,
    count(rate) AS sample_size
FROM markets LEFT JOIN rates USING (market_id)
GROUP BY ALL
