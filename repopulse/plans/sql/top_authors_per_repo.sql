WITH g AS (
  SELECT repo_name, author_name, count(*) AS commits FROM raw_commits
  WHERE author_name IS NOT NULL AND author_name <> 'unknown' GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_name ORDER BY commits DESC, author_name COLLATE "C" ASC) AS rk FROM g)
SELECT repo_name, CAST(rk AS INTEGER) AS rank, author_name, commits FROM r WHERE rk <= 3
