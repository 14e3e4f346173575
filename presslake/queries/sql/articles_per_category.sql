-- over: silver_articles
-- Distinct valid articles per cleaned category.
SELECT category, count(*) AS article_count, TIMESTAMP '2026-07-01 00:00:00' AS computed_at FROM silver_articles GROUP BY 1
