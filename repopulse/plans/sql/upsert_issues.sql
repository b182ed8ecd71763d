WITH f AS (SELECT DISTINCT * FROM issue_fetches),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id, batch_pos) AS a,
             row_number() OVER (PARTITION BY id ORDER BY run_id DESC, batch_pos DESC) AS z FROM f),
b1 AS (SELECT * FROM o WHERE a = 1),
bn AS (SELECT * FROM o WHERE z = 1)
SELECT COALESCE(r.id, b1.id) AS id,
       CASE WHEN r.id IS NOT NULL THEN r.repo_name ELSE b1.repo_name END AS repo_name,
       CASE WHEN r.id IS NOT NULL THEN r.title ELSE b1.title END AS title,
       CASE WHEN bn.id IS NOT NULL THEN bn.state ELSE r.state END AS state,
       CASE WHEN r.id IS NOT NULL THEN r.created_at ELSE b1.created_at END AS created_at,
       CASE WHEN bn.id IS NOT NULL THEN bn.closed_at ELSE r.closed_at END AS closed_at,
       CASE WHEN r.id IS NOT NULL THEN r.fetched_at ELSE b1.fetched_at END AS fetched_at
FROM raw_issues r FULL JOIN b1 ON r.id = b1.id LEFT JOIN bn ON bn.id = COALESCE(r.id, b1.id)
