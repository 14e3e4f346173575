-- over: silver_articles
-- Enriched articles in the fact shape, with source and category keys from the dimensions after the load.
SELECT a.article_id, a.title, a.url, a.content_length,
       CAST(a.wc AS INTEGER) AS word_count,
       CAST(round(CAST(a.wc AS DECIMAL(18, 3)) / 200, 1) AS DOUBLE) AS reading_time,
       a.wc > 800 AS is_long_form,
       CASE WHEN regexp_full_match(substr(a.published_at, 1, 10), '\d{4}-\d{2}-\d{2}')
            THEN CAST(strftime(try_strptime(substr(a.published_at, 1, 10), '%Y-%m-%d'), '%Y%m%d') AS INTEGER) END AS date_id,
       s.source_id, c.category_id,
       CASE WHEN a.language IN ('fr', 'en', 'ar', 'es', 'de', 'unknown') THEN a.language ELSE 'unknown' END AS language_code
FROM (SELECT *, len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS wc
      FROM silver_articles) a
LEFT JOIN (
  SELECT source_id, source_name FROM wh_sources
  UNION ALL
  SELECT CAST((SELECT max(source_id) FROM wh_sources) + row_number() OVER (ORDER BY first_seq, name) AS BIGINT), name
  FROM (SELECT coalesce(source, 'unknown') AS name, min(seq) AS first_seq FROM silver_articles GROUP BY 1)
  WHERE name NOT IN (SELECT source_name FROM wh_sources)
) s ON s.source_name = coalesce(a.source, 'unknown')
LEFT JOIN (
  SELECT category_id, category_name FROM wh_categories
  UNION ALL
  SELECT CAST((SELECT max(category_id) FROM wh_categories) + row_number() OVER (ORDER BY first_seq, name) AS BIGINT), name
  FROM (SELECT category AS name, min(seq) AS first_seq FROM silver_articles GROUP BY 1)
  WHERE name NOT IN (SELECT category_name FROM wh_categories)
) c ON c.category_name = a.category
