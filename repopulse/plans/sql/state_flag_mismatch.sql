SELECT id, repo_name, state, closed_at, closed_at IS NOT NULL AS is_closed
FROM raw_issues
WHERE (state = 'closed' AND closed_at IS NULL) OR (state = 'open' AND closed_at IS NOT NULL)
