WITH n AS (SELECT * FROM commit_fetches c WHERE NOT EXISTS (SELECT 1 FROM raw_commits r WHERE r.sha = c.sha)),
f AS (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY run_id, batch_pos) AS rn FROM n),
l AS (SELECT sha, repo_name, committed_at, fetched_at AS first_fetched_at,
             (epoch_us(fetched_at) - epoch_us(committed_at)) / 86400e6 AS lag_days
      FROM f WHERE rn = 1 AND committed_at IS NOT NULL)
SELECT *, CASE WHEN lag_days > 30 THEN 'late' ELSE 'future' END AS kind
FROM l WHERE lag_days > 30 OR lag_days < 0
