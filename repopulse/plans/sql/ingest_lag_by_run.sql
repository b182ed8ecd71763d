WITH n AS (SELECT * FROM commit_fetches c WHERE NOT EXISTS (SELECT 1 FROM raw_commits r WHERE r.sha = c.sha)),
f AS (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY run_id, batch_pos) AS rn FROM n),
g AS (SELECT run_id, count(*) AS new_commits,
             avg((epoch_us(fetched_at) - epoch_us(committed_at)) / 3600e6) AS mean_lag_hours,
             max((epoch_us(fetched_at) - epoch_us(committed_at)) / 3600e6) AS max_lag_hours
      FROM f WHERE rn = 1 GROUP BY run_id)
SELECT r.run_id, COALESCE(g.new_commits, 0) AS new_commits, g.mean_lag_hours, g.max_lag_hours
FROM (SELECT DISTINCT run_id FROM commit_fetches) r LEFT JOIN g ON g.run_id = r.run_id
