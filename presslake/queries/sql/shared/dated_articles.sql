-- Silver articles with the typed publication day, when the first 19 characters of the date are ISO.
SELECT *, CAST(CASE WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                      THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
                    WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}')
                      THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%d') END AS DATE) AS pub_day
FROM silver_articles
