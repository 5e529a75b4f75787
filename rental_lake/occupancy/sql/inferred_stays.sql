-- uses: night_history
WITH booked AS (
    SELECT *, (lag(night) OVER earlier, lag(became_unavailable_on) OVER earlier)
        IS DISTINCT FROM (night - 1, became_unavailable_on) AS starts_stay
    FROM night_history
    WHERE status = 'occupied_inferred'
    WINDOW earlier AS (PARTITION BY room_id ORDER BY night)
), numbered AS (
    SELECT *, count_if(starts_stay) OVER (PARTITION BY room_id ORDER BY night) AS stay FROM booked
)
SELECT room_id, min(night) AS check_in, max(night) + 1 AS check_out,
    CAST(count(*) AS INT) AS nights, became_unavailable_on AS booked_on,
    CAST(min(night) - became_unavailable_on AS INT) AS lead_days,
    CAST(count_if(last_available) AS INT) AS reopened_nights
FROM numbered
GROUP BY room_id, stay, became_unavailable_on
