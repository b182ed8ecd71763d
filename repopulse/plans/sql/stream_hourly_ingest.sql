WITH e AS (
  SELECT DISTINCT 'repos' AS entity, run_id, batch_pos, CAST(id AS VARCHAR) AS k, fetched_at FROM repo_fetches
  UNION ALL SELECT DISTINCT 'commits', run_id, batch_pos, sha, fetched_at FROM commit_fetches
  UNION ALL SELECT DISTINCT 'issues', run_id, batch_pos, CAST(id AS VARCHAR), fetched_at FROM issue_fetches
)
SELECT CAST(date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AS TIMESTAMP) AT TIME ZONE 'UTC' AS window_start, entity,
       count(*) AS rows, count(DISTINCT k) AS distinct_keys
FROM e GROUP BY 1, 2
