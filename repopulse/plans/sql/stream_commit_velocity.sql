WITH f AS (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY run_id, batch_pos) AS rn FROM commit_fetches)
SELECT CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS date_day, count(*) AS commits
FROM f WHERE rn = 1 GROUP BY 1 ORDER BY 1 ASC NULLS LAST
