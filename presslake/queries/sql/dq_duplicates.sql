-- Later rows repeating an earlier identity (article id, else URL).
WITH ids AS (
  SELECT seq, coalesce(nullif(article_id, ''), url, '') AS identity FROM raw_articles
)
SELECT seq, identity, 'DUPLICATE_ARTICLE_ID' AS message
FROM (SELECT *, row_number() OVER (PARTITION BY identity ORDER BY seq) AS rn FROM ids)
WHERE rn > 1
