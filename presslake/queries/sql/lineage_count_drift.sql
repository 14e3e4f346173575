-- Successful runs whose raw/silver lineage counts disagree with the journal's rows in and out.
WITH trail AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "timestamp", event_id) AS step
  FROM (SELECT DISTINCT * FROM lineage_log)
),
raw_c AS (SELECT run_id, arg_max(record_count, step) AS in_lineage FROM trail WHERE layer = 'raw' GROUP BY run_id),
silver_c AS (SELECT run_id, arg_max(record_count, step) AS out_lineage FROM trail WHERE layer = 'silver' GROUP BY run_id),
journal AS (
  SELECT run_id, status, articles_in, articles_out FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY event_time DESC, event_id DESC) AS rn FROM run_events
  ) WHERE rn = 1
)
SELECT j.run_id, j.articles_in, r.in_lineage, j.articles_out, s.out_lineage
FROM journal j LEFT JOIN raw_c r USING (run_id) LEFT JOIN silver_c s USING (run_id)
WHERE j.status = 'success'
  AND (j.articles_in IS DISTINCT FROM r.in_lineage OR j.articles_out IS DISTINCT FROM s.out_lineage
       OR r.in_lineage IS NULL OR s.out_lineage IS NULL)
