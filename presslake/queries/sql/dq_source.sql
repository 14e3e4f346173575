-- Articles with no source.
SELECT seq, CASE WHEN coalesce(source, '') = '' THEN 'MISSING_SOURCE' END AS message
FROM raw_articles
