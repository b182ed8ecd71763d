WITH i AS (
    SELECT repo_name, coalesce(closed_at <= TIMESTAMPTZ '2026-01-01 00:00:00+00', false) AS closed, created_at, closed_at
    FROM raw_issues WHERE created_at < TIMESTAMPTZ '2026-01-01 00:00:00+00'
),
a AS (
    SELECT repo_name, closed,
           greatest(epoch_us(CASE WHEN closed THEN closed_at ELSE TIMESTAMPTZ '2026-01-01 00:00:00+00' END) - epoch_us(created_at), 0) AS age
    FROM i
),
g AS (SELECT repo_name, age, count(*) AS n, count(*) FILTER (WHERE closed) AS c FROM a GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY repo_name ORDER BY age DESC) AS old FROM g),
s AS (SELECT *, product(1 - c / old) OVER (PARTITION BY repo_name ORDER BY age) AS still_open FROM r)
SELECT repo_name, CAST(sum(n) AS BIGINT) AS issues, CAST(sum(c) AS BIGINT) AS closed_issues,
       1 - coalesce(min(still_open) FILTER (WHERE age <= 30 * 86400000000), 1) AS closed_30d,
       min(age) FILTER (WHERE c > 0 AND still_open <= 0.5 + 1e-9) / 86400000000 AS median_days
FROM s GROUP BY repo_name
