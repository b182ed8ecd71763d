WITH d AS (SELECT DISTINCT repo_name, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS day
           FROM raw_commits WHERE committed_at IS NOT NULL),
i AS (SELECT repo_name, day, day - CAST(row_number() OVER (PARTITION BY repo_name ORDER BY day) AS INTEGER) AS anchor FROM d),
s AS (SELECT repo_name, anchor, count(*) AS len, min(day) AS s, max(day) AS e FROM i GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY len DESC, s ASC) AS rk,
             sum(len) OVER (PARTITION BY repo_name) AS active FROM s)
SELECT repo_name, CAST(active AS BIGINT) AS active_days, CAST(len AS INTEGER) AS longest_streak_days,
       s AS streak_start, e AS streak_end
FROM r WHERE rk = 1
