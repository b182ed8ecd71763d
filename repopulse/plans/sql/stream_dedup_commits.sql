WITH f AS (SELECT DISTINCT * FROM commit_fetches),
r AS (SELECT *, row_number() OVER (PARTITION BY sha ORDER BY run_id, batch_pos) AS a,
             first_value(fetched_at) OVER (PARTITION BY sha ORDER BY run_id DESC, batch_pos DESC) AS lf,
             count(*) OVER (PARTITION BY sha) AS n FROM f)
SELECT sha, repo_name, author_name, message, committed_at, fetched_at AS first_fetched_at, n AS sightings,
       lf AS last_fetched_at
FROM r WHERE a = 1
