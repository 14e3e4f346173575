-- Daily runs, articles, passed rows and mean score of logged quality checks.
SELECT CAST(checked_at AS DATE) AS day, count(*) AS runs, sum(total) AS articles, sum(passed) AS passed,
       avg(score) AS mean_score
FROM quality_log GROUP BY 1
