-- over: silver_articles
-- Articles per day bucket: the publication date's first ten characters, else the scrape date's.
SELECT coalesce(nullif(substr(published_at, 1, 10), ''), nullif(substr(scraped_at, 1, 10), '')) AS date,
       count(*) AS article_count, TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM silver_articles
WHERE coalesce(nullif(substr(published_at, 1, 10), ''), nullif(substr(scraped_at, 1, 10), '')) IS NOT NULL
GROUP BY 1
