-- over: silver_articles
-- Calendar fields of the normalised publication date, when its first 19 characters are ISO.
SELECT seq, ts AS published_at_ts, CAST(year(ts) AS INTEGER) AS pub_year, CAST(month(ts) AS INTEGER) AS pub_month,
       CAST(day(ts) AS INTEGER) AS pub_day, CAST(hour(ts) AS INTEGER) AS pub_hour, dayname(ts) AS pub_weekday
FROM (
  SELECT seq,
         CASE WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}')
                THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%dT%H:%M:%S')
              WHEN regexp_full_match(substr(published_at, 1, 19), '\d{4}-\d{2}-\d{2}')
                THEN try_strptime(substr(published_at, 1, 19), '%Y-%m-%d') END AS ts
  FROM silver_articles
)
