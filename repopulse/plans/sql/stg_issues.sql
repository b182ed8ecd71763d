SELECT id AS issue_id, repo_name, title, state, created_at, closed_at,
       closed_at IS NOT NULL AS is_closed,
       (epoch_us(closed_at) - epoch_us(created_at)) / 86400e6 AS days_to_close
FROM raw_issues
