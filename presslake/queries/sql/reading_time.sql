-- over: silver_articles
-- Reading minutes at 200 words per minute, one decimal, halves away from zero.
SELECT seq,
       CAST(round(CAST(len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS DECIMAL(18, 3)) / 200, 1) AS DOUBLE) AS reading_time_min
FROM silver_articles
