WITH m AS (
  SELECT 'raw_repos' AS table_name, max(fetched_at) AS max_loaded_at FROM raw_repos
  UNION ALL SELECT 'raw_commits', max(fetched_at) FROM raw_commits
  UNION ALL SELECT 'raw_issues', max(fetched_at) FROM raw_issues
), a AS (
  SELECT table_name, max_loaded_at,
         (epoch_us(TIMESTAMPTZ '2026-01-03 06:00:00+00') - epoch_us(max_loaded_at)) / 1e6 AS age_seconds
  FROM m
)
SELECT table_name, max_loaded_at, age_seconds,
       CASE WHEN age_seconds IS NULL THEN 'error'
            WHEN age_seconds <= 86400 THEN 'pass'
            WHEN age_seconds <= 3 * 86400 THEN 'warn'
            ELSE 'error' END AS status
FROM a
