-- over: anomaly_rows
-- One row per failed check per article.
SELECT * FROM anomaly_rows
