-- over: silver_articles
-- Articles per detected language and their share of all articles.
SELECT language, count(*) AS article_count,
       CAST(round(CAST(count(*) AS DECIMAL(38, 10)) * 100 / sum(count(*)) OVER (), 2) AS DOUBLE) AS percentage,
       TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM silver_articles GROUP BY 1
