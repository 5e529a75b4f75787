WITH finishes AS (
    SELECT * FROM sync_run_log
    WHERE status IN ('ok', 'error')
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, status) = 1
)
SELECT run_id, s.logged_at AS started_at, f.logged_at AS finished_at, s.market_id, s.stage,
    coalesce(f.status, 'running') AS status,
    if(f.status IS NULL, 0, f.rows_written) AS rows_written, f.error,
    (epoch_us(f.logged_at) - epoch_us(s.logged_at)) / 1e6 AS duration_seconds,
    row_number() OVER (ORDER BY s.logged_at DESC, run_id) AS recency_rank
FROM (SELECT DISTINCT * FROM sync_run_log WHERE status = 'running') s
LEFT JOIN finishes f USING (run_id)
