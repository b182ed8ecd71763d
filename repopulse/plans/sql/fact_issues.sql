WITH i AS (SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS date_day FROM raw_issues),
r AS (SELECT DISTINCT id AS repo_id, name AS repo_name FROM raw_repos)
SELECT i.id AS issue_id, i.repo_name, r.repo_id, i.state, i.created_at, i.closed_at,
       i.closed_at IS NOT NULL AS is_closed,
       (epoch_us(i.closed_at) - epoch_us(i.created_at)) / 86400e6 AS days_to_close,
       i.date_day, CAST(strftime(i.date_day, '%Y%m%d') AS INTEGER) AS date_key
FROM i LEFT JOIN r ON i.repo_name = r.repo_name
