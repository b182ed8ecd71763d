WITH e AS (
  SELECT 'repos' AS entity, run_id, batch_pos, CAST(id AS VARCHAR) AS k FROM repo_fetches
  UNION ALL SELECT 'commits', run_id, batch_pos, sha FROM commit_fetches
  UNION ALL SELECT 'issues', run_id, batch_pos, CAST(id AS VARCHAR) FROM issue_fetches
),
stored AS (
  SELECT 'repos' AS entity, CAST(id AS VARCHAR) AS k FROM raw_repos
  UNION ALL SELECT 'commits', sha FROM raw_commits
  UNION ALL SELECT 'issues', CAST(id AS VARCHAR) FROM raw_issues
),
firsts AS (
  SELECT entity, k, min(run_id) AS run_id FROM e
  WHERE NOT EXISTS (SELECT 1 FROM stored s WHERE s.entity = e.entity AND s.k = e.k)
  GROUP BY 1, 2
),
nk AS (SELECT entity, run_id, count(*) AS new_keys FROM firsts GROUP BY 1, 2),
g AS (SELECT entity, run_id, count(*) AS rows, count(*) - count(DISTINCT batch_pos) AS copies,
             count(DISTINCT k) AS distinct_keys FROM e GROUP BY 1, 2)
SELECT g.run_id, g.entity, g.rows, g.copies, g.distinct_keys, COALESCE(nk.new_keys, 0) AS new_keys
FROM g LEFT JOIN nk ON nk.entity = g.entity AND nk.run_id = g.run_id
