SELECT *, CAST(CASE WHEN json_valid(body) THEN body END AS JSON) AS document
FROM (SELECT DISTINCT * FROM raw_fetches)
WHERE http_status = 200 AND json_valid(body)
