-- uses: current_calendars
SELECT * FROM current_calendars WHERE night - DATE '2026-06-15' BETWEEN 0 AND 89
