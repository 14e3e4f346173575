-- over: silver_articles
-- The 30 greatest day buckets (plain text order), returned oldest first.
SELECT date, article_count FROM (
  SELECT coalesce(nullif(substr(published_at, 1, 10), ''), nullif(substr(scraped_at, 1, 10), '')) AS date,
         count(*) AS article_count
  FROM silver_articles
  WHERE coalesce(nullif(substr(published_at, 1, 10), ''), nullif(substr(scraped_at, 1, 10), '')) IS NOT NULL
  GROUP BY 1 ORDER BY date DESC LIMIT 30
) ORDER BY date
