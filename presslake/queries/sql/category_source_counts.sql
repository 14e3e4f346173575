-- over: silver_articles
-- Articles and exact distinct non-null sources per category.
SELECT category, count(*) AS article_count, count(DISTINCT source) AS source_count FROM silver_articles GROUP BY 1
