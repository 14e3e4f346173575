-- over: silver_articles
-- Articles per calendar day of the typed publication time; undated rows excluded.
SELECT CAST(ts AS DATE) AS day, count(*) AS article_count
FROM (
  SELECT CASE WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%d') END AS ts
  FROM silver_articles
)
WHERE ts IS NOT NULL GROUP BY 1
