WITH r AS (SELECT DISTINCT id, name FROM raw_repos)
SELECT i.repo_name,
       count(*) FILTER (WHERE i.closed_at IS NOT NULL) AS closed_issues,
       count(*) FILTER (WHERE i.closed_at IS NULL) AS open_issues
FROM raw_issues i LEFT JOIN r ON i.repo_name = r.name
GROUP BY i.repo_name
ORDER BY closed_issues DESC, i.repo_name ASC NULLS LAST
