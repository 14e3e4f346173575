-- The ten latest quality summaries.
SELECT log_id, run_id, checked_at, total, passed, score
FROM quality_log ORDER BY checked_at DESC, log_id DESC LIMIT 10
