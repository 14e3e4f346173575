-- Facts per publication day and source through the date and source dimensions.
SELECT strptime(CAST(CAST(f.date_id AS BIGINT) AS VARCHAR), '%Y%m%d')::DATE AS full_date, s.source_name,
       count(*) AS article_count, avg(f.word_count) AS avg_words
FROM wh_facts f JOIN wh_sources s ON f.source_id = s.source_id
WHERE f.date_id IS NOT NULL
GROUP BY 1, 2
