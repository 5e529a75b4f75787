-- uses: seed_warehouse
SELECT market_id, CAST(row_number() OVER (ORDER BY name, market_id) AS INT) AS list_order, name,
    state, regulation,
    coalesce((SELECT list(event_id ORDER BY start_date NULLS LAST, event_id) FROM seed_warehouse e
        WHERE e.market_id = m.market_id), []) AS event_ids
FROM markets m
WHERE active
