-- over: silver_articles, dated_articles
-- Rows of each of the four aggregates over the enriched articles.
SELECT 'source_word_stats' AS name, (SELECT count(*) FROM (SELECT DISTINCT source FROM silver_articles)) AS rows
UNION ALL
SELECT 'articles_per_published_day', (SELECT count(DISTINCT pub_day) FROM dated_articles)
UNION ALL
SELECT 'category_source_counts', (SELECT count(DISTINCT category) FROM silver_articles)
UNION ALL
SELECT 'articles_per_language', (SELECT count(DISTINCT language) FROM silver_articles)
