WITH f AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id DESC, batch_pos DESC) AS rn FROM issue_fetches)
SELECT repo_name, count(*) FILTER (WHERE closed_at IS NOT NULL) AS closed_issues,
       count(*) FILTER (WHERE closed_at IS NULL) AS open_issues
FROM f WHERE rn = 1 GROUP BY repo_name
