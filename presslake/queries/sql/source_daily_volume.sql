-- over: silver_articles, dated_articles
-- Articles and mean words per publication day and source (null as Unknown).
SELECT pub_day AS day, coalesce(source, 'Unknown') AS source, count(*) AS article_count,
       avg(len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+'))) AS avg_words
FROM dated_articles WHERE pub_day IS NOT NULL GROUP BY 1, 2
