WITH f AS (SELECT DISTINCT * FROM issue_fetches),
o AS (SELECT 0 AS src, NULL::BIGINT AS run_id, NULL::BIGINT AS batch_pos, id, state FROM raw_issues
      UNION ALL SELECT 1, run_id, batch_pos, id, state FROM f),
l AS (SELECT id, lag(state) OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS from_state, state AS to_state
      FROM o WHERE state IS NOT NULL)
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id) AS issues
FROM l WHERE from_state IS NOT NULL AND from_state <> to_state
GROUP BY 1, 2
