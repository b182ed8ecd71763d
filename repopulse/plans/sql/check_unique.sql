WITH r AS (SELECT DISTINCT id AS repo_id, name AS repo_name, owner, stars, language,
                  COALESCE(description, 'No description') AS description, url FROM raw_repos),
fc AS (SELECT c.sha FROM raw_commits c LEFT JOIN r ON c.repo_name = r.repo_name),
fi AS (SELECT i.id FROM raw_issues i LEFT JOIN r ON i.repo_name = r.repo_name),
k AS (
  SELECT 'stg_repos' AS model, 'repo_id' AS column_name, CAST(id AS VARCHAR) AS value FROM raw_repos
  UNION ALL SELECT 'stg_commits', 'sha', sha FROM raw_commits
  UNION ALL SELECT 'stg_issues', 'issue_id', CAST(id AS VARCHAR) FROM raw_issues
  UNION ALL SELECT 'dim_repositories', 'repo_id', CAST(repo_id AS VARCHAR) FROM r
  UNION ALL SELECT 'fact_commits', 'sha', sha FROM fc
  UNION ALL SELECT 'fact_issues', 'issue_id', CAST(id AS VARCHAR) FROM fi
)
SELECT model, column_name, value, count(*) AS occurrences
FROM k WHERE value IS NOT NULL
GROUP BY 1, 2, 3 HAVING count(*) > 1
