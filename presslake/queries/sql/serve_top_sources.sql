-- over: silver_articles
-- The 20 sources with most articles, ranked, ties by source.
SELECT source, article_count,
       CAST(row_number() OVER (ORDER BY article_count DESC, source) AS INTEGER) AS rank
FROM (SELECT coalesce(source, 'Unknown') AS source, count(*) AS article_count FROM silver_articles GROUP BY 1)
ORDER BY article_count DESC, source LIMIT 20
