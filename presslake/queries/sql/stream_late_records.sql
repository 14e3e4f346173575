-- Decoded records whose broker time is more than an hour after their ingestion time.
WITH d AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS v
  FROM article_stream
),
t AS (
  SELECT "partition", "offset", v ->> 'article_id' AS article_id,
         try_strptime(v ->> 'ingested_at', ['%Y-%m-%dT%H:%M:%S.%f', '%Y-%m-%dT%H:%M:%S']) AS it,
         CAST("timestamp" AS TIMESTAMP) AS ts
  FROM d WHERE v IS NOT NULL
)
SELECT "partition", "offset", article_id, CAST((epoch_us(ts) - epoch_us(it)) // 1000000 AS BIGINT) AS lateness_seconds
FROM t WHERE it IS NOT NULL AND epoch_us(ts) - epoch_us(it) > 3600000000
