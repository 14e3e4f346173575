-- over: silver_articles, dated_articles
-- Silver articles with text statistics, reading time, calendar parts and the long-form flag.
SELECT seq, article_id, source, language,
       CAST(wc AS INTEGER) AS word_count, CAST(length(content) AS INTEGER) AS char_count,
       CAST(len(regexp_extract_all(title, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS INTEGER) AS title_word_count,
       CAST(round(CAST(wc AS DECIMAL(18, 3)) / 200, 1) AS DOUBLE) AS reading_time_min,
       ts AS published_at_ts, CAST(year(ts) AS INTEGER) AS pub_year, CAST(month(ts) AS INTEGER) AS pub_month,
       CAST(day(ts) AS INTEGER) AS pub_day, dayname(ts) AS pub_weekday, CAST(hour(ts) AS INTEGER) AS pub_hour,
       wc > 800 AS is_long_form, TIMESTAMP '2026-07-01 00:00:00' AS transformed_at
FROM (
  SELECT *, len(regexp_extract_all(content, '[^\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+')) AS wc,
         CASE WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%d') END AS ts
  FROM dated_articles
)
