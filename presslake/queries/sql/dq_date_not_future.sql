-- Publication dates after the check time, or no valid date in their first 19 characters.
WITH p AS (
  SELECT seq, published_at,
         CASE WHEN regexp_full_match(substr(published_at, 1, 19), '(\d{4}-\d{2}-\d{2}|\d{8})([T ]\d{2}:\d{2}(:\d{2})?)?')
                THEN TRY_CAST(regexp_replace(substr(published_at, 1, 19), '^(\d{4})(\d{2})(\d{2})', '\1-\2-\3') AS TIMESTAMP) END AS ts
  FROM raw_articles
)
SELECT seq,
       CASE WHEN coalesce(published_at, '') = '' THEN NULL
            WHEN ts IS NULL THEN 'INVALID_DATE_FORMAT: ' || published_at
            WHEN ts > TIMESTAMP '2026-07-01 00:00:00' THEN 'FUTURE_DATE: ' || published_at END AS message
FROM p
