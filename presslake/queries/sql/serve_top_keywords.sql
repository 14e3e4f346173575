-- over: silver_articles, keyword_occurrences
-- The 20 keywords in the most articles' own top-20 lists, ties by keyword.
SELECT keyword, frequency FROM (
  SELECT token AS keyword, count(*) AS frequency FROM (
    SELECT seq, token, row_number() OVER (PARTITION BY seq ORDER BY n DESC, first_pos) AS rk
    FROM (SELECT seq, token, count(*) AS n, min(pos) AS first_pos FROM keyword_occurrences GROUP BY seq, token)
  ) WHERE rk <= 20 GROUP BY token
) ORDER BY frequency DESC, keyword LIMIT 20
