-- over: silver_articles, keyword_occurrences
-- Row counts of the seven gold tables built from one silver input.
SELECT 'articles_per_source' AS table_name, count(DISTINCT coalesce(source, 'Unknown')) AS row_count FROM silver_articles
UNION ALL
SELECT 'articles_per_day', count(DISTINCT coalesce(nullif(substr(published_at, 1, 10), ''), nullif(substr(scraped_at, 1, 10), '')))
FROM silver_articles
UNION ALL
SELECT 'articles_per_category', count(DISTINCT category) FROM silver_articles
UNION ALL
SELECT 'articles_per_country', count(DISTINCT coalesce(country, 'Unknown')) FROM silver_articles
UNION ALL
SELECT 'language_distribution', count(DISTINCT language) FROM silver_articles
UNION ALL
SELECT 'top_keywords', least(30, count(DISTINCT token)) FROM (
  SELECT token, row_number() OVER (PARTITION BY seq ORDER BY n DESC, first_pos) AS rk
  FROM (SELECT seq, token, count(*) AS n, min(pos) AS first_pos FROM keyword_occurrences GROUP BY seq, token)
) WHERE rk <= 20
UNION ALL
SELECT 'news_trends', least(10, count(DISTINCT category)) FROM silver_articles
