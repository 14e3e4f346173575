-- Article identity as the hex MD5 of the exact URL, and whether it equals the stored id.
SELECT seq, md5(url) AS url_id, coalesce(md5(url) = article_id, false) AS matches
FROM raw_articles
