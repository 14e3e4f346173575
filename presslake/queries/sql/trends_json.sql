-- over: silver_articles
-- The trends table's sample titles and sources as compact JSON arrays.
SELECT t.category,
       CAST(to_json(coalesce((SELECT list(title ORDER BY seq) FROM (
                   SELECT title, seq FROM silver_articles s WHERE s.category = t.category ORDER BY seq LIMIT 3)
                 WHERE coalesce(title, '') <> ''), [])) AS VARCHAR) AS sample_titles_json,
       CAST(to_json(coalesce((SELECT list_sort(list_distinct(list(source))) FROM silver_articles s
                 WHERE s.category = t.category AND coalesce(source, '') <> ''), [])) AS VARCHAR) AS sources_json
FROM (SELECT category, count(*) AS article_count FROM silver_articles GROUP BY 1
      ORDER BY article_count DESC, category LIMIT 10) t
