WITH f AS (SELECT DISTINCT * FROM repo_fetches),
r AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id DESC, batch_pos DESC) AS rn,
             count(*) OVER (PARTITION BY id) AS n, min(run_id) OVER (PARTITION BY id) AS fr,
             max(run_id) OVER (PARTITION BY id) AS lr
      FROM f)
SELECT id, name, owner, stars, forks, language, description, url, fetched_at,
       n AS sightings, fr AS first_run_id, lr AS last_run_id
FROM r WHERE rn = 1
