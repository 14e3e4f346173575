-- Failed events per DAG and day, with the most frequent first error line (ties: smaller text).
WITH failed AS (
  SELECT dag_id, CAST(event_time AS DATE) AS day, run_id, trim(split_part(error, chr(10), 1)) AS line
  FROM run_events WHERE status = 'failed'
),
lines AS (
  SELECT dag_id, day, line, count(*) AS n FROM failed WHERE line IS NOT NULL GROUP BY ALL
),
top AS (
  SELECT dag_id, day, line AS top_error FROM (
    SELECT *, row_number() OVER (PARTITION BY dag_id, day ORDER BY n DESC, line) AS rn FROM lines
  ) WHERE rn = 1
)
SELECT f.dag_id, f.day, f.failures, f.runs, t.top_error
FROM (SELECT dag_id, day, count(*) AS failures, count(DISTINCT run_id) AS runs FROM failed GROUP BY ALL) f
LEFT JOIN top t USING (dag_id, day)
