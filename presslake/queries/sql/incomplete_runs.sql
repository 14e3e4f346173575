-- Runs whose lineage trail has no quality stage.
WITH trail AS (SELECT DISTINCT * FROM lineage_log),
last AS (
  SELECT run_id, layer AS last_layer,
         row_number() OVER (PARTITION BY run_id ORDER BY "timestamp" DESC, event_id DESC) AS rn
  FROM trail
)
SELECT l.run_id, l.last_layer, s.stages
FROM last l
JOIN (SELECT run_id, count(DISTINCT layer) AS stages, count(*) FILTER (WHERE layer = 'quality') AS q
      FROM trail GROUP BY run_id) s USING (run_id)
WHERE l.rn = 1 AND s.q = 0
