-- uses: night_history
WITH members AS (
    SELECT comp_set_id, room_id,
        (SELECT avg(search_price) FROM search_snapshots s
            WHERE s.room_id = m.room_id AND search_price > 0 AND as_of >= DATE '2026-05-16') AS adr,
        (SELECT avg(CAST(status = 'occupied_inferred' AS INT)) FROM night_history h
            WHERE h.room_id = m.room_id AND status IN ('occupied_inferred', 'vacant')
                AND DATE '2026-06-15' - night BETWEEN 1 AND 365) AS occupancy_est
    FROM comp_set_members m
)
SELECT m.comp_set_id, m.room_id, m.adr, m.occupancy_est, count(p.room_id) AS peer_count,
    avg(p.adr) AS peer_adr, avg(p.occupancy_est) AS peer_occupancy,
    m.adr / nullif(peer_adr, 0) AS rate_index,
    m.occupancy_est / nullif(peer_occupancy, 0) AS occupancy_index
FROM members m LEFT JOIN members p ON p.comp_set_id = m.comp_set_id AND p.room_id <> m.room_id
GROUP BY m.comp_set_id, m.room_id, m.adr, m.occupancy_est
