-- over: silver_articles, keyword_occurrences
-- Per detected language, the ten words in the most of its articles' own top-20 lists.
SELECT language, keyword, frequency, CAST(rank AS INTEGER) AS rank FROM (
  SELECT language, keyword, frequency,
         row_number() OVER (PARTITION BY language ORDER BY frequency DESC, keyword) AS rank
  FROM (
    SELECT s.language, k.token AS keyword, count(*) AS frequency
    FROM (
      SELECT seq, token, row_number() OVER (PARTITION BY seq ORDER BY n DESC, first_pos) AS rk
      FROM (SELECT seq, token, count(*) AS n, min(pos) AS first_pos FROM keyword_occurrences GROUP BY seq, token)
    ) k JOIN silver_articles s USING (seq)
    WHERE k.rk <= 20 GROUP BY 1, 2
  )
) WHERE rank <= 10
