SELECT repo_name, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS date_day, count(*) AS commits
FROM raw_commits GROUP BY 1, 2
