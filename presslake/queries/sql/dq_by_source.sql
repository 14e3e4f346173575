-- over: anomaly_rows
-- Rows, passed rows and score per source as stored (null its own group).
SELECT r.source, count(*) AS total, count(*) FILTER (WHERE a.seq IS NULL) AS passed,
       CAST(round(CAST(count(*) FILTER (WHERE a.seq IS NULL) AS DECIMAL(38, 10)) * 100 / count(*), 1) AS DOUBLE) AS score
FROM raw_articles r LEFT JOIN (SELECT DISTINCT seq FROM anomaly_rows) a ON r.seq = a.seq
GROUP BY r.source
