WITH r AS (SELECT DISTINCT id, name FROM raw_repos),
g AS (
  SELECT i.repo_name,
         count(*) FILTER (WHERE i.closed_at IS NOT NULL) AS closed_issues,
         count(*) FILTER (WHERE i.closed_at IS NULL) AS open_issues
  FROM raw_issues i LEFT JOIN r ON i.repo_name = r.name
  GROUP BY i.repo_name
)
SELECT CAST(row_number() OVER (ORDER BY closed_issues DESC, repo_name COLLATE "C" ASC NULLS LAST) AS INTEGER) AS rank,
       repo_name, closed_issues, open_issues
FROM g
ORDER BY rank
LIMIT 5
