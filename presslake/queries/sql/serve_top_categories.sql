-- over: silver_articles
-- The eight categories with most articles, ties by category.
SELECT category, count(*) AS article_count FROM silver_articles GROUP BY 1
ORDER BY article_count DESC, category LIMIT 8
