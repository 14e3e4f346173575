-- over: anomaly_rows
-- The first 20 anomalies in row then check order, and how many remain.
SELECT seq, "check", message, greatest((SELECT count(*) FROM anomaly_rows) - 20, 0) AS remaining
FROM anomaly_rows ORDER BY seq, check_pos LIMIT 20
