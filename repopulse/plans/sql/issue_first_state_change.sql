WITH f AS (SELECT DISTINCT * FROM issue_fetches),
o AS (SELECT 0 AS src, NULL::BIGINT AS run_id, NULL::BIGINT AS batch_pos, id, repo_name, state, created_at, fetched_at FROM raw_issues
      UNION ALL SELECT 1, run_id, batch_pos, id, repo_name, state, created_at, fetched_at FROM f),
s AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS seq FROM o WHERE state IS NOT NULL),
firsts AS (SELECT id, repo_name, state AS s0, created_at AS c0 FROM s WHERE seq = 1),
chg AS (SELECT s.id, min(s.seq) AS cseq FROM s JOIN firsts USING (id) WHERE s.state <> firsts.s0 GROUP BY s.id),
per AS (SELECT firsts.id, firsts.repo_name, chg.id IS NOT NULL AS changed,
               (epoch_us(x.fetched_at) - epoch_us(firsts.c0)) / 3600e6 AS hours
        FROM firsts LEFT JOIN chg ON chg.id = firsts.id LEFT JOIN s x ON x.id = chg.id AND x.seq = chg.cseq)
SELECT repo_name, count(*) AS issues, count(*) FILTER (WHERE changed) AS changed_issues,
       quantile_cont(hours, 0.5) FILTER (WHERE changed) AS median_hours_to_change
FROM per GROUP BY repo_name
