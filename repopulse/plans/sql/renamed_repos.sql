WITH f AS (SELECT DISTINCT * FROM repo_fetches),
o AS (SELECT 0 AS src, NULL::BIGINT AS run_id, NULL::BIGINT AS batch_pos, id, name, fetched_at FROM raw_repos
      UNION ALL SELECT 1, run_id, batch_pos, id, name, fetched_at FROM f),
n AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY src, run_id, batch_pos) AS seq FROM o WHERE name IS NOT NULL),
a AS (SELECT id, first(name ORDER BY seq) AS first_name, first(name ORDER BY seq DESC) AS latest_name,
             count(DISTINCT name) AS name_count FROM n GROUP BY id HAVING count(DISTINCT name) >= 2),
b AS (SELECT a.id, max(n.seq) FILTER (WHERE n.name <> a.latest_name) AS last_other FROM a JOIN n ON a.id = n.id GROUP BY a.id)
SELECT a.id, (SELECT name FROM raw_repos r WHERE r.id = a.id) AS stored_name, a.first_name, a.latest_name, a.name_count,
       (SELECT n.fetched_at FROM n WHERE n.id = a.id AND n.seq = b.last_other + 1) AS renamed_at
FROM a JOIN b ON a.id = b.id
