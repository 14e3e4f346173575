-- over: silver_articles
-- The source dimension after a get-or-create load: stored names keep their ids, new names follow in first-seen order.
SELECT source_id, source_name, false AS is_new FROM wh_sources
UNION ALL
SELECT CAST((SELECT max(source_id) FROM wh_sources) + row_number() OVER (ORDER BY first_seq, name) AS BIGINT), name, true
FROM (SELECT coalesce(source, 'unknown') AS name, min(seq) AS first_seq FROM silver_articles GROUP BY 1)
WHERE name NOT IN (SELECT source_name FROM wh_sources)
