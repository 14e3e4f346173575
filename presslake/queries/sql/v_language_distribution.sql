-- Facts per language through the six-row language dimension, with the share of the joined total.
WITH dim AS (
  SELECT * FROM (VALUES (1, 'fr', 'Français'), (2, 'en', 'English'), (3, 'ar', 'العربية'),
                        (4, 'es', 'Español'), (5, 'de', 'Deutsch'), (6, 'unknown', 'Unknown'))
         AS t(language_id, language_code, language_name)
),
c AS (
  SELECT d.language_name, d.language_code, count(*) AS article_count
  FROM wh_facts f JOIN dim d ON f.language_id = d.language_id GROUP BY 1, 2
)
SELECT language_name, language_code, article_count,
       CAST(round(CAST(article_count AS DECIMAL(38, 10)) * 100 / sum(article_count) OVER (), 2) AS DOUBLE) AS percentage
FROM c
