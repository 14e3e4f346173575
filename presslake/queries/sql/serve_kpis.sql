-- over: silver_articles
-- Articles and sources over the top-20 source rows, and all categories.
SELECT CAST(coalesce(sum(article_count), 0) AS BIGINT) AS total_articles, count(*) AS total_sources,
       (SELECT count(DISTINCT category) FROM silver_articles) AS total_categories
FROM (SELECT coalesce(source, 'Unknown') AS source, count(*) AS article_count FROM silver_articles GROUP BY 1
      ORDER BY article_count DESC, source LIMIT 20)
