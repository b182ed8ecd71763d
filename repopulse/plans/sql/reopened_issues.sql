WITH f AS (SELECT DISTINCT * FROM issue_fetches),
o AS (SELECT 0 AS src, NULL::BIGINT AS run_id, NULL::BIGINT AS batch_pos, id, repo_name, closed_at FROM raw_issues
      UNION ALL SELECT 1, run_id, batch_pos, id, repo_name, closed_at FROM f),
l AS (SELECT *, closed_at IS NOT NULL AS c,
             lag(closed_at IS NOT NULL) OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS pc,
             row_number() OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS seq
      FROM o)
SELECT id, first(repo_name ORDER BY seq) AS repo_name,
       count(*) FILTER (WHERE NOT c AND pc) AS reopen_count,
       first(c ORDER BY seq DESC) AS last_is_closed
FROM l GROUP BY id HAVING count(*) FILTER (WHERE NOT c AND pc) > 0
