SELECT repo_name, author_name, count(*) AS commits, min(committed_at) AS first_commit_at,
       max(committed_at) AS last_commit_at
FROM raw_commits GROUP BY 1, 2
