-- over: anomaly_rows
-- Batch totals: rows, rows without anomalies, failed rows, duplicates and the score.
SELECT total, total - failed AS passed, failed, duplicates,
       CASE WHEN total = 0 THEN 0.0
            ELSE CAST(round(CAST(total - failed AS DECIMAL(38, 10)) * 100 / total, 1) AS DOUBLE) END AS score,
       TIMESTAMP '2026-07-01 00:00:00' AS checked_at
FROM (SELECT (SELECT count(*) FROM raw_articles) AS total,
             (SELECT count(DISTINCT seq) FROM anomaly_rows) AS failed,
             (SELECT count(*) FROM anomaly_rows WHERE "check" = 'duplicate') AS duplicates)
