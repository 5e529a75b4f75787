-- uses: calendar_changes
SELECT room_id, night, as_of AS detected_on, 'became_unavailable' AS event_type,
    true AS prev_available, false AS curr_available
FROM calendar_changes
WHERE change_type = 'closed'
