WITH a AS (SELECT repo_name, author_name, count(*) AS n FROM raw_commits
           WHERE author_name IS NOT NULL AND author_name <> 'unknown' GROUP BY 1, 2),
r AS (SELECT *, sum(n) OVER (PARTITION BY repo_name) AS total,
             sum(n) OVER (PARTITION BY repo_name ORDER BY n DESC, author_name COLLATE "C" ASC ROWS UNBOUNDED PRECEDING) AS running,
             row_number() OVER (PARTITION BY repo_name ORDER BY n DESC, author_name COLLATE "C" ASC) AS pos FROM a)
SELECT repo_name, CAST(max(total) AS BIGINT) AS commits, count(*) AS authors,
       CAST(min(pos) FILTER (WHERE running >= 0.5 * total) AS INTEGER) AS bus_factor,
       max(author_name) FILTER (WHERE pos = 1) AS top_author,
       max(n) FILTER (WHERE pos = 1) / max(total) AS top_author_share
FROM r GROUP BY repo_name
