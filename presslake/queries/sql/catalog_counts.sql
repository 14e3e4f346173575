-- over: silver_articles, keyword_occurrences
-- Record counts of the registered datasets after a run over the raw batch.
SELECT dataset_id, record_count, TIMESTAMP '2026-07-01 00:00:00' AS updated_at FROM (
  SELECT 'bronze_articles' AS dataset_id, (SELECT count(*) FROM raw_articles) AS record_count
  UNION ALL SELECT 'silver_articles', (SELECT count(*) FROM silver_articles)
  UNION ALL SELECT 'gold_articles_per_source', (SELECT count(DISTINCT coalesce(source, 'Unknown')) FROM silver_articles)
  UNION ALL SELECT 'gold_top_keywords', least(30, (
    SELECT count(DISTINCT token) FROM (
      SELECT token, row_number() OVER (PARTITION BY seq ORDER BY n DESC, first_pos) AS rk
      FROM (SELECT seq, token, count(*) AS n, min(pos) AS first_pos FROM keyword_occurrences GROUP BY seq, token)
    ) WHERE rk <= 20))
  UNION ALL SELECT 'gold_news_trends', least(10, (SELECT count(DISTINCT category) FROM silver_articles))
)
