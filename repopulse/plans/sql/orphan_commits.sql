SELECT repo_name, count(*) AS commits, max(committed_at) AS last_committed_at
FROM raw_commits c
WHERE repo_name IS NULL OR NOT EXISTS (SELECT 1 FROM raw_repos r WHERE r.name = c.repo_name)
GROUP BY repo_name
