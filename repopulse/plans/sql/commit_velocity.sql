WITH c AS (SELECT CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS date_day, repo_name FROM raw_commits),
r AS (SELECT DISTINCT id, name FROM raw_repos)
SELECT c.date_day, count(*) AS num_commits
FROM c LEFT JOIN r ON c.repo_name = r.name
GROUP BY c.date_day
ORDER BY c.date_day ASC NULLS LAST
