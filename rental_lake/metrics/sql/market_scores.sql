-- uses: market_revenue
WITH parts AS (
    SELECT market_id, coalesce(occupancy_est, 0) AS occ_component,
        least(coalesce(adr, 0) / 10000, 1) AS adr_component,
        least(coalesce(revenue_mo, 0) / 200000, 1) AS revenue_component,
        CAST(CASE regulation WHEN 'Moderate' THEN 0.05 WHEN 'High' THEN 0.15 ELSE 0 END AS DOUBLE)
            AS regulation_penalty
    FROM market_revenue JOIN markets USING (market_id)
)
SELECT DATE '2026-06-15' AS as_of, market_id,
    greatest(0,
        0.4 * occ_component + 0.3 * adr_component + 0.3 * revenue_component - regulation_penalty
    ) AS score,
    * EXCLUDE (market_id)
FROM parts
