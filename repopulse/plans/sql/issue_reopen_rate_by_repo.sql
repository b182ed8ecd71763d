WITH o AS (
    SELECT id, repo_name, closed_at, row_number() OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS seq
    FROM (SELECT 0 AS src, 0 AS run_id, 0 AS batch_pos, id, repo_name, closed_at FROM raw_issues
          UNION ALL SELECT DISTINCT 1, run_id, batch_pos, id, repo_name, closed_at FROM issue_fetches)
),
c AS (SELECT id, min(seq) AS seq FROM o WHERE closed_at IS NOT NULL GROUP BY id),
e AS (
    SELECT f.repo_name, CAST(date_trunc('month', o.closed_at) AS DATE) AS month_start,
           EXISTS (SELECT 1 FROM o AS later WHERE later.id = c.id AND later.seq > c.seq AND later.closed_at IS NULL) AS reopened
    FROM c JOIN o ON o.id = c.id AND o.seq = c.seq JOIN o AS f ON f.id = c.id AND f.seq = 1
)
SELECT repo_name, month_start, count(*) AS closed_issues, count(*) FILTER (WHERE reopened) AS reopened_issues,
       count(*) FILTER (WHERE reopened) / count(*) AS reopen_rate
FROM e GROUP BY repo_name, month_start
