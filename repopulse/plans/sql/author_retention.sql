WITH a AS (SELECT DISTINCT author_name, CAST(date_trunc('month', committed_at AT TIME ZONE 'UTC') AS DATE) AS m
           FROM raw_commits WHERE committed_at IS NOT NULL AND author_name IS NOT NULL AND author_name <> 'unknown')
SELECT a.m AS month_start, count(*) AS active_authors,
       CASE WHEN a.m < (SELECT max(m) FROM a) THEN count(b.author_name) END AS retained_authors,
       CASE WHEN a.m < (SELECT max(m) FROM a) THEN count(b.author_name) / count(*) END AS retention_rate
FROM a LEFT JOIN a b ON b.author_name = a.author_name AND b.m = CAST(a.m + INTERVAL 1 MONTH AS DATE)
GROUP BY a.m ORDER BY a.m
