-- Missing or malformed article URLs.
SELECT seq,
       CASE WHEN coalesce(url, '') = '' THEN 'MISSING_URL'
            WHEN NOT regexp_full_match(url, '^https?://[^ \t\n\x0b\f\r/$.?#].[^ \t\n\x0b\f\r]*$')
              THEN 'INVALID_URL: ' || substr(url, 1, 80) END AS message
FROM raw_articles
