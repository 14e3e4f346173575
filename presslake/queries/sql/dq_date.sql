-- Articles with neither a publication nor a scrape date.
SELECT seq,
       CASE WHEN coalesce(published_at, '') = '' AND coalesce(scraped_at, '') = '' THEN 'MISSING_DATE' END AS message
FROM raw_articles
