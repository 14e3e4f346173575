-- over: silver_articles, dated_articles
-- Daily articles per category and the change from the category's previous day with articles.
SELECT category, day, article_count,
       article_count - lag(article_count) OVER (PARTITION BY category ORDER BY day) AS change
FROM (SELECT category, pub_day AS day, count(*) AS article_count FROM dated_articles WHERE pub_day IS NOT NULL GROUP BY 1, 2)
