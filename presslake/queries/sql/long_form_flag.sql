-- over: silver_articles
-- Articles of more than 800 words.
SELECT seq,
       len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) > 800 AS is_long_form
FROM silver_articles
