-- uses: sightings
SELECT *, false AS is_new FROM search_snapshots
UNION ALL
SELECT * EXCLUDE (name), true
FROM sightings ANTI JOIN search_snapshots USING (as_of, market_id, room_id)
