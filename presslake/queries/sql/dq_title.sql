-- Titles missing or under 3 characters once Unicode white space is trimmed.
SELECT seq,
       CASE WHEN title IS NULL
              OR length(regexp_replace(title, '^[\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')) < 3
            THEN 'MISSING_TITLE' END AS message
FROM raw_articles
