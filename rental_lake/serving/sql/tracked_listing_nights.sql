-- uses: night_history, current_calendars
SELECT room_id, night,
    CAST(row_number() OVER (PARTITION BY room_id ORDER BY night) AS INT) AS night_number, status,
    became_unavailable_on, observation_count, available IS NOT NULL AS in_calendar, available,
    price, currency
FROM night_history
SEMI JOIN comp_set_members USING (room_id)
LEFT JOIN current_calendars USING (room_id, night)
