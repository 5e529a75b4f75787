-- uses: sync_run_history
SELECT * EXCLUDE (recency_rank) FROM sync_run_history WHERE recency_rank <= 50
