-- over: silver_articles
-- The first valid row per article id after cleaning, in the silver shape.
SELECT seq, article_id, title, published_at, category, content_length, source, language FROM silver_articles
