-- One row per failed check per article; repeated rows give only their duplicate anomaly.
WITH ids AS (
  SELECT *, row_number() OVER (PARTITION BY coalesce(nullif(article_id, ''), url, '') ORDER BY seq) > 1 AS dup,
         CASE WHEN regexp_full_match(substr(published_at, 1, 19), '(\d{4}-\d{2}-\d{2}|\d{8})([T ]\d{2}:\d{2}(:\d{2})?)?')
                THEN TRY_CAST(regexp_replace(substr(published_at, 1, 19), '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3') AS TIMESTAMP) END AS ts
  FROM raw_articles
),
checks AS (
  SELECT seq, article_id, title, 0 AS check_pos, 'coherence' AS dimension, 'duplicate' AS "check",
         'DUPLICATE_ARTICLE_ID' AS message FROM ids WHERE dup
  UNION ALL
  SELECT seq, article_id, title, 1, 'completeness', 'title', 'MISSING_TITLE' FROM ids
  WHERE NOT dup AND (title IS NULL OR length(regexp_replace(title, '^[\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) < 3)
  UNION ALL
  SELECT seq, article_id, title, 2, 'completeness', 'content',
         CASE WHEN coalesce(content, '') = '' OR length(content) < 100 THEN 'CONTENT_TOO_SHORT (< 100 chars)'
              ELSE 'CONTENT_TOO_SHORT (< 30 words)' END
  FROM ids
  WHERE NOT dup AND (coalesce(content, '') = '' OR length(content) < 100
        OR len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) < 30)
  UNION ALL
  SELECT seq, article_id, title, 3, 'completeness', 'date', 'MISSING_DATE' FROM ids
  WHERE NOT dup AND coalesce(published_at, '') = '' AND coalesce(scraped_at, '') = ''
  UNION ALL
  SELECT seq, article_id, title, 4, 'completeness', 'url',
         CASE WHEN coalesce(url, '') = '' THEN 'MISSING_URL' ELSE 'INVALID_URL: ' || substr(url, 1, 80) END
  FROM ids
  WHERE NOT dup AND (coalesce(url, '') = '' OR NOT regexp_full_match(url, '^https?://[^ \t\n\x0b\f\r/$.?#].[^ \t\n\x0b\f\r]*$'))
  UNION ALL
  SELECT seq, article_id, title, 5, 'completeness', 'source', 'MISSING_SOURCE' FROM ids
  WHERE NOT dup AND coalesce(source, '') = ''
  UNION ALL
  SELECT seq, article_id, title, 6, 'completeness', 'language', 'MISSING_LANGUAGE' FROM ids
  WHERE NOT dup AND coalesce(language, '') IN ('', 'unknown')
  UNION ALL
  SELECT seq, article_id, title, 7, 'validity', 'date_not_future',
         CASE WHEN ts IS NULL THEN 'INVALID_DATE_FORMAT: ' || published_at ELSE 'FUTURE_DATE: ' || published_at END
  FROM ids
  WHERE NOT dup AND coalesce(published_at, '') <> '' AND (ts IS NULL OR ts > TIMESTAMP '2026-07-01 00:00:00')
  UNION ALL
  SELECT seq, article_id, title, 8, 'validity', 'known_source', 'UNKNOWN_SOURCE: ' || coalesce(source, '') FROM ids
  WHERE NOT dup AND (source IS NULL OR source NOT IN ('Hespress', 'Akhbarona', 'Lakom', 'Barlamane', 'Al Jazeera', 'BBC News', 'Reuters', 'CNN'))
)
SELECT seq, CAST(check_pos AS INTEGER) AS check_pos, article_id, substr(title, 1, 60) AS title, dimension, "check", message
FROM checks
