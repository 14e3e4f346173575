-- over: anomaly_rows
-- Completeness, validity and coherence: one minus failures over rows times checks, as a percentage.
SELECT CAST(round((1 - CAST(c AS DECIMAL(38, 10)) / (t * 6)) * 100, 1) AS DOUBLE) AS completeness,
       CAST(round((1 - CAST(v AS DECIMAL(38, 10)) / (t * 2)) * 100, 1) AS DOUBLE) AS validity,
       CAST(round((1 - CAST(h AS DECIMAL(38, 10)) / (t * 1)) * 100, 1) AS DOUBLE) AS coherence
FROM (SELECT (SELECT count(*) FROM raw_articles) AS t,
             (SELECT count(*) FROM anomaly_rows WHERE dimension = 'completeness') AS c,
             (SELECT count(*) FROM anomaly_rows WHERE dimension = 'validity') AS v,
             (SELECT count(*) FROM anomaly_rows WHERE dimension = 'coherence') AS h)
