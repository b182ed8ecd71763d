WITH f AS (SELECT DISTINCT * FROM repo_fetches),
l AS (SELECT *, CASE WHEN row_number() OVER w = 1
                       OR name IS DISTINCT FROM lag(name) OVER w
                       OR owner IS DISTINCT FROM lag(owner) OVER w
                       OR language IS DISTINCT FROM lag(language) OVER w
                       OR description IS DISTINCT FROM lag(description) OVER w
                       OR url IS DISTINCT FROM lag(url) OVER w THEN 1 ELSE 0 END AS chg
      FROM f WINDOW w AS (PARTITION BY id ORDER BY run_id, batch_pos)),
v AS (SELECT *, sum(chg) OVER (PARTITION BY id ORDER BY run_id, batch_pos ROWS UNBOUNDED PRECEDING) AS version FROM l),
s AS (SELECT * FROM v WHERE chg = 1)
SELECT id, CAST(version AS INTEGER) AS version, name, owner, language, description, url,
       fetched_at AS valid_from,
       lead(fetched_at) OVER (PARTITION BY id ORDER BY version) AS valid_to,
       lead(version) OVER (PARTITION BY id ORDER BY version) IS NULL AS is_current
FROM s
