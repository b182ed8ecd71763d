WITH f AS (SELECT DISTINCT id, run_id, batch_pos, stars FROM repo_fetches),
o AS (SELECT id, 0 AS src, NULL::BIGINT AS run_id, NULL::BIGINT AS batch_pos, stars FROM raw_repos WHERE stars IS NOT NULL
      UNION ALL SELECT id, 1, run_id, batch_pos, stars FROM f WHERE stars IS NOT NULL),
l AS (SELECT *, lag(stars) OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS old_stars FROM o)
SELECT id, run_id, batch_pos, old_stars, stars AS new_stars, CAST(stars AS BIGINT) - old_stars AS delta
FROM l WHERE src = 1 AND old_stars IS NOT NULL AND old_stars <> stars
