-- over: silver_articles
-- Top 10 categories with up to three sample titles (smallest seq first) and their sorted sources.
SELECT t.category, t.article_count,
       coalesce((SELECT list(title ORDER BY seq) FROM (
                   SELECT title, seq FROM silver_articles s WHERE s.category = t.category ORDER BY seq LIMIT 3)
                 WHERE coalesce(title, '') <> ''), []) AS sample_titles,
       coalesce((SELECT list_sort(list_distinct(list(source))) FROM silver_articles s
                 WHERE s.category = t.category AND coalesce(source, '') <> ''), []) AS sources,
       TIMESTAMP '2026-07-01 00:00:00' AS computed_at
FROM (SELECT category, count(*) AS article_count FROM silver_articles GROUP BY 1
      ORDER BY article_count DESC, category LIMIT 10) t
