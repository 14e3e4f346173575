-- Sources outside the eight known outlets.
SELECT seq,
       CASE WHEN source IS NULL
              OR source NOT IN ('Hespress', 'Akhbarona', 'Lakom', 'Barlamane', 'Al Jazeera', 'BBC News', 'Reuters', 'CNN')
            THEN 'UNKNOWN_SOURCE: ' || coalesce(source, '') END AS message
FROM raw_articles
