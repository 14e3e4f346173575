-- Duration in whole seconds and attempt count of every finished run.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn,
         min(event_time) OVER (PARTITION BY run_id) AS start_time
  FROM run_events
)
SELECT r.run_id,
       CAST(epoch(r.event_time) AS BIGINT) - CAST(epoch(r.start_time) AS BIGINT) AS duration_seconds,
       (SELECT count(DISTINCT e.event_time) FROM run_events e WHERE e.run_id = r.run_id AND e.status = 'running') AS attempts
FROM ranked r WHERE r.rn = 1 AND r.status IN ('success', 'failed')
