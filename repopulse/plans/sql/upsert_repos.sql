WITH f AS (SELECT DISTINCT * FROM repo_fetches),
o AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY run_id, batch_pos) AS a,
             row_number() OVER (PARTITION BY id ORDER BY run_id DESC, batch_pos DESC) AS z FROM f),
b1 AS (SELECT * FROM o WHERE a = 1),
bn AS (SELECT * FROM o WHERE z = 1)
SELECT COALESCE(r.id, b1.id) AS id,
       CASE WHEN r.id IS NOT NULL THEN r.name ELSE b1.name END AS name,
       CASE WHEN r.id IS NOT NULL THEN r.owner ELSE b1.owner END AS owner,
       CASE WHEN bn.id IS NOT NULL THEN bn.stars ELSE r.stars END AS stars,
       CASE WHEN bn.id IS NOT NULL THEN bn.forks ELSE r.forks END AS forks,
       CASE WHEN r.id IS NOT NULL THEN r.language ELSE b1.language END AS language,
       CASE WHEN r.id IS NOT NULL THEN r.description ELSE b1.description END AS description,
       CASE WHEN r.id IS NOT NULL THEN r.url ELSE b1.url END AS url,
       CASE WHEN bn.id IS NOT NULL THEN bn.fetched_at ELSE r.fetched_at END AS fetched_at
FROM raw_repos r FULL JOIN b1 ON r.id = b1.id LEFT JOIN bn ON bn.id = COALESCE(r.id, b1.id)
