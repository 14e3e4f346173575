-- over: silver_articles
-- Distinct valid articles per country code (null as Unknown).
SELECT coalesce(country, 'Unknown') AS country, count(*) AS article_count, TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM silver_articles GROUP BY 1
