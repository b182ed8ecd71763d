WITH c AS (SELECT CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS date_day, repo_name FROM raw_commits
           WHERE committed_at IS NOT NULL),
r AS (SELECT DISTINCT id, name FROM raw_repos)
SELECT r.name AS repo_name, rpad(dayname(c.date_day), 9, ' ') AS day_name,
       CAST(dayofweek(c.date_day) AS INTEGER) AS day_of_week, count(*) AS num_commits
FROM c JOIN r ON c.repo_name = r.name
GROUP BY 1, 2, 3
