WITH s AS (SELECT repo_name, (epoch_us(closed_at) - epoch_us(created_at)) / 86400e6 AS d FROM raw_issues)
SELECT repo_name, count(*) AS closed_count, avg(d) AS mean_days,
       quantile_cont(d, 0.5) AS median_days, quantile_cont(d, 0.9) AS p90_days,
       min(d) AS min_days, max(d) AS max_days
FROM s WHERE d IS NOT NULL GROUP BY repo_name
