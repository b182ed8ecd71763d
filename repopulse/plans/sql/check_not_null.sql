WITH r AS (SELECT DISTINCT id AS repo_id, name AS repo_name, owner, stars, language,
                  COALESCE(description, 'No description') AS description, url FROM raw_repos),
fc AS (SELECT c.sha FROM raw_commits c LEFT JOIN r ON c.repo_name = r.repo_name),
fi AS (SELECT i.id FROM raw_issues i LEFT JOIN r ON i.repo_name = r.repo_name)
SELECT 'stg_repos' AS model, 'repo_id' AS column_name, count(*) FILTER (WHERE id IS NULL) AS failures FROM raw_repos
UNION ALL SELECT 'stg_commits', 'sha', count(*) FILTER (WHERE sha IS NULL) FROM raw_commits
UNION ALL SELECT 'stg_issues', 'issue_id', count(*) FILTER (WHERE id IS NULL) FROM raw_issues
UNION ALL SELECT 'dim_repositories', 'repo_id', count(*) FILTER (WHERE repo_id IS NULL) FROM r
UNION ALL SELECT 'fact_commits', 'sha', count(*) FILTER (WHERE sha IS NULL) FROM fc
UNION ALL SELECT 'fact_issues', 'issue_id', count(*) FILTER (WHERE id IS NULL) FROM fi
