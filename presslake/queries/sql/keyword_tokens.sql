-- over: silver_articles, keyword_occurrences
-- Keyword tokens per article with their position among kept tokens.
SELECT seq, pos, token FROM keyword_occurrences
