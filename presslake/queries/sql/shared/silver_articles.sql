-- Deduplicated silver articles: cleaned text, normalised date, detected language, first valid row per id.
WITH cleaned AS (
  SELECT *,
         CASE WHEN coalesce(title, '') = '' THEN NULL ELSE nullif(trim(regexp_replace(nfc_normalize(trim(replace(replace(replace(replace(replace(replace(replace(
           regexp_replace(title, '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&apos;', ''''),
           chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))),
           '[\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), '') END AS c_title,
         CASE WHEN coalesce(content, '') = '' THEN NULL ELSE nullif(trim(regexp_replace(nfc_normalize(trim(replace(replace(replace(replace(replace(replace(replace(
           regexp_replace(content, '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&apos;', ''''),
           chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))),
           '[\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), '') END AS c_content,
         CASE WHEN coalesce(category, '') = '' THEN NULL ELSE nullif(trim(regexp_replace(nfc_normalize(trim(replace(replace(replace(replace(replace(replace(replace(
           regexp_replace(category, '<[^>]+>', ' ', 'g'), '&amp;', '&'), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&nbsp;', ' '), '&apos;', ''''),
           chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288))),
           '[\t-\r\x1c-\x1f\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+', ' ', 'g'), ' '), '') END AS c_category
  FROM raw_articles
),
valid AS (
  SELECT *, list_slice(regexp_extract_all(lower(c_content), '[\p{L}\p{N}_]+'), 1, 100) AS words
  FROM cleaned WHERE length(c_title) >= 5 AND length(c_content) >= 100
),
labelled AS (
  SELECT *,
         CASE WHEN length(c_content) < 30 THEN coalesce(nullif(language, ''), 'unknown')
              WHEN length(regexp_replace(c_content, '[^\x{0600}-\x{06FF}]+', '', 'g')) * 5 > length(c_content) THEN 'ar'
              WHEN len(list_distinct(list_intersect(words, ['le','la','les','de','du','en','est','une','que','pour','dans'])))
                 > len(list_distinct(list_intersect(words, ['the','a','an','is','was','are','for','in','of','and','to']))) THEN 'fr'
              WHEN len(list_distinct(list_intersect(words, ['the','a','an','is','was','are','for','in','of','and','to']))) > 0 THEN 'en'
              ELSE coalesce(nullif(language, ''), 'unknown') END AS detected
  FROM valid
),
dated AS (
  SELECT *,
         coalesce(
           CASE WHEN regexp_matches(d, '^\d{1,4}-\d{1,2}-\d{1,2}T')
                THEN try_strptime(regexp_replace(d, '(Z|[+-]\d{2}:?\d{2})$', ''), '%Y-%m-%dT%H:%M:%S') END,
           try_strptime(d, '%Y-%m-%d %H:%M:%S'), try_strptime(d, '%d/%m/%Y %H:%M'), try_strptime(d, '%d/%m/%Y'),
           try_strptime(d, '%B %d, %Y')) AS parsed
  FROM (SELECT *, trim(substr(published_at, 1, 25),
          chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(28) || chr(29) || chr(30) || chr(31) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS d
        FROM labelled)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY article_id ORDER BY seq) AS rn FROM dated
)
SELECT seq, article_id, c_title AS title, c_content AS content, coalesce(c_category, 'Non classé') AS category,
       CASE WHEN coalesce(published_at, '') = '' THEN NULL
            ELSE coalesce(strftime(parsed, '%Y-%m-%dT%H:%M:%S'), published_at) END AS published_at,
       CAST(length(c_content) AS INTEGER) AS content_length, source, url, detected AS language, country, scraped_at
FROM ranked WHERE rn = 1
