WITH d AS (
  SELECT CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS date_day FROM raw_commits
  UNION
  SELECT CAST(created_at AT TIME ZONE 'UTC' AS DATE) FROM raw_issues
)
SELECT CAST(strftime(date_day, '%Y%m%d') AS INTEGER) AS date_key, date_day,
       CAST(year(date_day) AS INTEGER) AS year, CAST(month(date_day) AS INTEGER) AS month,
       CAST(dayofweek(date_day) AS INTEGER) AS day_of_week,
       rpad(dayname(date_day), 9, ' ') AS day_name
FROM d
