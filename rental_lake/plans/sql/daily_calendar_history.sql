-- uses: daily_observations
WITH flips AS (
    SELECT DISTINCT s.room_id, s.night, s.day
    FROM (SELECT *, CAST(scraped_at AS DATE) AS day FROM calendar_scrapes WHERE NOT available) s
    ASOF JOIN daily_observations o
        ON o.room_id = s.room_id AND o.night = s.night AND s.day > o.as_of
    WHERE o.available
), nights AS (
    SELECT min(as_of) AS known_from FROM daily_observations GROUP BY room_id, night
)
SELECT as_of, count(*) AS observations, (SELECT count(*) FROM flips WHERE day = as_of) AS flips,
    (SELECT count(*) FROM nights WHERE known_from <= as_of) AS history_rows
FROM daily_observations
GROUP BY as_of
