-- Current state of each run from its latest (event_time, event_id) event.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn,
         min(event_time) OVER (PARTITION BY run_id) AS start_time
  FROM run_events
)
SELECT run_id, dag_id, status, start_time,
       CASE WHEN status IN ('success', 'failed') THEN event_time END AS end_time,
       CASE WHEN status = 'success' THEN articles_in END AS articles_in,
       CASE WHEN status = 'success' THEN articles_out END AS articles_out,
       CASE WHEN status = 'success' THEN notes END AS notes,
       CASE WHEN status = 'failed' THEN substr(error, 1, 500) END AS error
FROM ranked WHERE rn = 1
