-- uses: night_history, calendar_changes
WITH usual AS (
    SELECT room_id, avg(search_price) AS usual FROM search_snapshots WHERE search_price > 0
    GROUP BY room_id
), nights AS (
    SELECT room_id, status,
        if(status = 'occupied_inferred', if(prev_price > 0, prev_price, usual), NULL) AS rate
    FROM (SELECT *, became_unavailable_on AS as_of FROM night_history)
    LEFT JOIN calendar_changes USING (room_id, night, as_of)
    LEFT JOIN usual USING (room_id)
    WHERE DATE '2026-06-15' - night BETWEEN 1 AND 365
)
SELECT room_id, count(*) FILTER (status = 'occupied_inferred') AS occupied_nights,
    count(*) FILTER (status = 'vacant') AS vacant_nights,
    occupied_nights / nullif(occupied_nights + vacant_nights, 0) AS occupancy_est,
    avg(rate) AS adr, coalesce(sum(rate), 0) AS revenue_est
FROM listings LEFT JOIN nights USING (room_id)
GROUP BY room_id
