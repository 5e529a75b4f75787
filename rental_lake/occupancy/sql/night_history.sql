-- uses: daily_observations, occupancy_flips
WITH watched AS (
    SELECT room_id, night, arg_max(available, as_of) AS last_available,
        CAST(count(*) AS INT) AS observation_count
    FROM daily_observations
    GROUP BY ALL
), flipped AS (
    SELECT room_id, night, min(detected_on) AS became_unavailable_on
    FROM occupancy_flips
    GROUP BY ALL
)
SELECT room_id, night,
    CASE
        WHEN became_unavailable_on IS NOT NULL THEN 'occupied_inferred'
        WHEN night < DATE '2026-06-15' THEN if(last_available, 'vacant', 'always_blocked')
        ELSE if(last_available, 'open_future', 'blocked_future')
    END AS status,
    became_unavailable_on, last_available, observation_count
FROM watched LEFT JOIN flipped USING (room_id, night)
