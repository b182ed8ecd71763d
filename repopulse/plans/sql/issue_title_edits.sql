WITH f AS (SELECT DISTINCT * FROM issue_fetches),
o AS (SELECT 0 AS src, NULL::BIGINT AS run_id, NULL::BIGINT AS batch_pos, id, title FROM raw_issues
      UNION ALL SELECT 1, run_id, batch_pos, id, title FROM f),
s AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS seq FROM o)
SELECT id, first(title ORDER BY seq) AS kept_title, first(title ORDER BY seq DESC) AS latest_title,
       count(DISTINCT title) AS title_count
FROM s GROUP BY id HAVING count(DISTINCT title) >= 2
