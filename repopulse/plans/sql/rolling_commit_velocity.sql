WITH d AS (SELECT CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS day FROM raw_commits WHERE committed_at IS NOT NULL),
b AS (SELECT min(day) AS lo, max(day) AS hi FROM d),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b)
SELECT s.date_day,
       (SELECT count(*) FROM d WHERE d.day = s.date_day) AS commits,
       (SELECT count(*) FROM d WHERE d.day BETWEEN s.date_day - 6 AND s.date_day) AS commits_7d
FROM s ORDER BY s.date_day
