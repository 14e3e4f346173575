-- Keyword tokens of title and content per silver article, in order, without the language's stopwords.
SELECT seq, CAST(row_number() OVER (PARTITION BY seq ORDER BY i) - 1 AS INTEGER) AS pos, w AS token
FROM (
  SELECT seq, language,
         unnest(regexp_extract_all(lower(title || ' ' || content), '[\p{L}\p{N}_]+')) AS w,
         generate_subscripts(regexp_extract_all(lower(title || ' ' || content), '[\p{L}\p{N}_]+'), 1) AS i
  FROM silver_articles
)
WHERE regexp_full_match(w, '[a-z\x{00C0}-\x{00FF}\x{0621}-\x{064A}]{4,}')
  AND NOT list_contains(
    CASE language
      WHEN 'fr' THEN ['aussi', 'avec', 'bien', 'comme', 'dans', 'donc', 'elle', 'elles', 'leur', 'leurs', 'mais', 'même', 'nous', 'plus', 'pour', 'tout', 'très', 'vous']
      WHEN 'en' THEN ['been', 'being', 'could', 'does', 'from', 'have', 'might', 'shall', 'should', 'that', 'these', 'they', 'this', 'those', 'were', 'what', 'when', 'where', 'which', 'will', 'with', 'would']
      WHEN 'ar' THEN ['التي', 'الذي']
      ELSE ['aussi', 'avec', 'bien', 'comme', 'dans', 'donc', 'elle', 'elles', 'leur', 'leurs', 'mais', 'même', 'nous', 'plus', 'pour', 'tout', 'très', 'vous',
            'been', 'being', 'could', 'does', 'from', 'have', 'might', 'shall', 'should', 'that', 'these', 'they', 'this', 'those', 'were', 'what', 'when', 'where', 'which', 'will', 'with', 'would',
            'التي', 'الذي']
    END, w)
