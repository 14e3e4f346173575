-- over: silver_articles
-- The category dimension after a get-or-create load: stored names keep their ids, new names follow in first-seen order.
SELECT category_id, category_name, false AS is_new FROM wh_categories
UNION ALL
SELECT CAST((SELECT max(category_id) FROM wh_categories) + row_number() OVER (ORDER BY first_seq, name) AS BIGINT), name, true
FROM (SELECT category AS name, min(seq) AS first_seq FROM silver_articles GROUP BY 1)
WHERE name NOT IN (SELECT category_name FROM wh_categories)
