-- Each run's lineage trail in time order, identical repeated rows once.
SELECT run_id, event_id,
       CAST(row_number() OVER (PARTITION BY run_id ORDER BY "timestamp", event_id) AS INTEGER) AS step,
       layer, operation, input_ref, output_ref, record_count
FROM (SELECT DISTINCT * FROM lineage_log)
