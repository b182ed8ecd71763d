WITH c AS (
  SELECT CAST(date_trunc('month', committed_at AT TIME ZONE 'UTC') AS DATE) AS m, count(*) AS commits,
         count(DISTINCT author_name) AS authors
  FROM raw_commits WHERE committed_at IS NOT NULL GROUP BY 1),
o AS (SELECT CAST(date_trunc('month', created_at AT TIME ZONE 'UTC') AS DATE) AS m, count(*) AS n
      FROM raw_issues WHERE created_at IS NOT NULL GROUP BY 1),
x AS (SELECT CAST(date_trunc('month', closed_at AT TIME ZONE 'UTC') AS DATE) AS m, count(*) AS n
      FROM raw_issues WHERE closed_at IS NOT NULL GROUP BY 1),
b AS (SELECT min(m) AS lo, max(m) AS hi FROM (SELECT m FROM c UNION ALL SELECT m FROM o UNION ALL SELECT m FROM x)),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month_start FROM b)
SELECT s.month_start, COALESCE(c.commits, 0) AS commits, COALESCE(c.authors, 0) AS authors,
       COALESCE(o.n, 0) AS issues_opened, COALESCE(x.n, 0) AS issues_closed
FROM s LEFT JOIN c ON c.m = s.month_start LEFT JOIN o ON o.m = s.month_start LEFT JOIN x ON x.m = s.month_start
ORDER BY s.month_start
