-- Articles with no usable declared language.
SELECT seq, CASE WHEN coalesce(language, '') IN ('', 'unknown') THEN 'MISSING_LANGUAGE' END AS message
FROM raw_articles
