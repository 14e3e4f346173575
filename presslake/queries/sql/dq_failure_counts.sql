-- over: anomaly_rows
-- Failures per check within each dimension.
SELECT dimension, "check", count(*) AS failures FROM anomaly_rows GROUP BY ALL
