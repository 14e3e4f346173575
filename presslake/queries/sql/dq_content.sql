-- Bodies under 100 characters, else under 30 white-space separated words.
SELECT seq,
       CASE WHEN coalesce(content, '') = '' OR length(content) < 100 THEN 'CONTENT_TOO_SHORT (< 100 chars)'
            WHEN len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) < 30
              THEN 'CONTENT_TOO_SHORT (< 30 words)' END AS message
FROM raw_articles
