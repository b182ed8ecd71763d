WITH f AS (SELECT DISTINCT * FROM issue_fetches),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id DESC, batch_pos DESC) AS rn,
             count(*) OVER (PARTITION BY id) AS n,
             first_value(fetched_at) OVER (PARTITION BY id ORDER BY run_id, batch_pos) AS ff
      FROM f)
SELECT id, repo_name, title, state, created_at, closed_at, closed_at IS NOT NULL AS is_closed,
       n AS sightings, ff AS first_fetched_at, fetched_at AS last_fetched_at
FROM r WHERE rn = 1
