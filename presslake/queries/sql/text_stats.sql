-- over: silver_articles
-- Word, character and title-word counts per silver article.
SELECT seq,
       CAST(len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS word_count,
       CAST(length(content) AS INTEGER) AS char_count,
       CAST(len(regexp_extract_all(title, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS title_word_count
FROM silver_articles
