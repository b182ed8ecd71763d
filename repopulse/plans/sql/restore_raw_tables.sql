-- Records that runs after 2026-03-31 added or changed, told from each key's last values.
WITH r AS (
    SELECT f.id, min(f.run_id) > 202603312359 AND any_value(s.id) IS NULL AS later, any_value(s.id) AS stored,
           arg_max({'a': f.stars, 'b': f.forks, 'c': f.fetched_at}, (f.run_id, f.batch_pos)) AS now,
           arg_max({'a': f.stars, 'b': f.forks, 'c': f.fetched_at}, (f.run_id, f.batch_pos)) FILTER (WHERE f.run_id <= 202603312359) AS early,
           any_value({'a': s.stars, 'b': s.forks, 'c': s.fetched_at}) AS old
    FROM repo_fetches f LEFT JOIN raw_repos s ON s.id = f.id GROUP BY f.id
),
i AS (
    SELECT f.id, min(f.run_id) > 202603312359 AND any_value(s.id) IS NULL AS later, any_value(s.id) AS stored,
           arg_max({'a': f.state, 'b': f.closed_at}, (f.run_id, f.batch_pos)) AS now,
           arg_max({'a': f.state, 'b': f.closed_at}, (f.run_id, f.batch_pos)) FILTER (WHERE f.run_id <= 202603312359) AS early,
           any_value({'a': s.state, 'b': s.closed_at}) AS old
    FROM issue_fetches f LEFT JOIN raw_issues s ON s.id = f.id GROUP BY f.id
)
SELECT 'repos' AS entity, CAST(id AS VARCHAR) AS record_key, CASE WHEN later THEN 'removed' ELSE 'reverted' END AS change
FROM r WHERE later OR now IS DISTINCT FROM coalesce(early, old)
UNION ALL
SELECT 'issues', CAST(id AS VARCHAR), CASE WHEN later THEN 'removed' ELSE 'reverted' END
FROM i WHERE later OR now IS DISTINCT FROM coalesce(early, old)
UNION ALL
SELECT 'commits', sha, 'removed'
FROM commit_fetches WHERE sha NOT IN (SELECT sha FROM raw_commits) GROUP BY sha HAVING min(run_id) > 202603312359
