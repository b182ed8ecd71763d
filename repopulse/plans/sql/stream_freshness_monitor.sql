WITH f AS (
  SELECT 'repos' AS entity, fetched_at FROM repo_fetches
  UNION ALL SELECT 'commits', fetched_at FROM commit_fetches
  UNION ALL SELECT 'issues', fetched_at FROM issue_fetches
),
s AS (
  SELECT 'repos' AS entity, max(fetched_at) AS m FROM raw_repos
  UNION ALL SELECT 'commits', max(fetched_at) FROM raw_commits
  UNION ALL SELECT 'issues', max(fetched_at) FROM raw_issues
),
b AS (SELECT min(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS lo, max(CAST(fetched_at AT TIME ZONE 'UTC' AS DATE)) AS hi FROM f),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b),
g AS (
  SELECT d.date_day, s.entity,
         greatest(s.m, (SELECT max(fetched_at) FROM f WHERE f.entity = s.entity
                          AND CAST(f.fetched_at AT TIME ZONE 'UTC' AS DATE) <= d.date_day)) AS latest,
         CAST(d.date_day + 1 AS TIMESTAMP) AT TIME ZONE 'UTC' AS e
  FROM d, s
)
SELECT date_day, entity, latest, (epoch_us(e) - epoch_us(latest)) / 1e6 AS age_seconds,
       CASE WHEN latest IS NULL THEN 'error'
            WHEN epoch_us(e) - epoch_us(latest) <= 86400e6 THEN 'pass'
            WHEN epoch_us(e) - epoch_us(latest) <= 3 * 86400e6 THEN 'warn' ELSE 'error' END AS status
FROM g
