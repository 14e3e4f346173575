-- over: silver_articles
-- The fact table after an incremental load: stored facts unchanged, unseen article ids appended.
SELECT article_id, source_id, CAST(word_count AS INTEGER) AS word_count, false AS is_new FROM wh_facts
UNION ALL
SELECT a.article_id, s.source_id,
       CAST(len(regexp_extract_all(a.content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER),
       true
FROM silver_articles a
LEFT JOIN (
  SELECT source_id, source_name FROM wh_sources
  UNION ALL
  SELECT CAST((SELECT max(source_id) FROM wh_sources) + row_number() OVER (ORDER BY first_seq, name) AS BIGINT), name
  FROM (SELECT coalesce(source, 'unknown') AS name, min(seq) AS first_seq FROM silver_articles GROUP BY 1)
  WHERE name NOT IN (SELECT source_name FROM wh_sources)
) s ON s.source_name = coalesce(a.source, 'unknown')
WHERE a.article_id IS NOT NULL AND a.title IS NOT NULL AND a.article_id NOT IN (SELECT article_id FROM wh_facts)
