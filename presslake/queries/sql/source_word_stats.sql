-- over: silver_articles
-- Articles and mean word count per source as stored (null its own group).
SELECT source, count(*) AS article_count,
       avg(len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS avg_word_count
FROM silver_articles GROUP BY 1
