SELECT 'repos' AS entity,
       (SELECT count(*) FROM (SELECT id FROM raw_repos UNION SELECT id FROM repo_fetches)) AS table_rows,
       (SELECT max(run_id) FROM repo_fetches) AS max_run_id
UNION ALL SELECT 'commits', (SELECT count(*) FROM (SELECT sha FROM raw_commits UNION SELECT sha FROM commit_fetches)),
       (SELECT max(run_id) FROM commit_fetches)
UNION ALL SELECT 'issues', (SELECT count(*) FROM (SELECT id FROM raw_issues UNION SELECT id FROM issue_fetches)),
       (SELECT max(run_id) FROM issue_fetches)
