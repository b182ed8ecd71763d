WITH o AS (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY run_id, batch_pos) AS a FROM commit_fetches)
SELECT sha, repo_name, author_name, message, committed_at, fetched_at FROM raw_commits
UNION ALL
SELECT sha, repo_name, author_name, message, committed_at, fetched_at FROM o
WHERE a = 1 AND sha NOT IN (SELECT sha FROM raw_commits)
