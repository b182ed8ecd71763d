WITH a AS (SELECT * FROM api_responses WHERE attempt BETWEEN 1 AND 3),
e AS (SELECT *, min(CASE WHEN status IN (200, 404) THEN attempt END) OVER (PARTITION BY request_id) AS endat FROM a),
c AS (SELECT * FROM e WHERE endat IS NULL OR attempt <= endat),
r AS (SELECT request_id, max(run_id) AS run_id, max(endpoint) AS endpoint, max(owner) AS owner, max(repo) AS repo,
             max(page) AS page, bool_or(status = 200) AS ok,
             max(CASE WHEN status = 200 THEN body END) AS body,
             max(CASE WHEN status = 200 THEN requested_at END) AS fetched_at
      FROM c GROUP BY request_id),
p AS (SELECT r.*, ok AND json_valid(body) AND json_type(body) = 'ARRAY' AND json_array_length(body) > 0 AS u,
             row_number() OVER (PARTITION BY run_id, owner, repo ORDER BY page) AS seq
      FROM r JOIN load_runs l USING (run_id) WHERE endpoint = 'commits' AND page <= l.max_commit_pages),
w AS (SELECT *, min(CASE WHEN u THEN 1 ELSE 0 END) OVER (PARTITION BY run_id, owner, repo ORDER BY page ROWS UNBOUNDED PRECEDING) AS allu FROM p),
k AS (SELECT * FROM w WHERE allu = 1 AND page = seq),
i AS (SELECT run_id, owner, repo, page, fetched_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM k),
t AS (SELECT i.*, json_extract(body, '$[' || position || ']') AS it FROM i),
x AS (SELECT t.*, json_extract(it, '$.commit.author') AS author FROM t)
SELECT run_id, owner, repo AS repo_name, CAST(page AS INTEGER) AS page, CAST(position AS INTEGER) AS position,
       json_extract_string(it, '$.sha') AS sha,
       CASE WHEN author IS NULL OR json_type(author) <> 'OBJECT' OR json_extract(author, '$.name') IS NULL THEN 'unknown'
            ELSE json_extract_string(author, '$.name') END AS author_name,
       split_part(json_extract_string(it, '$.commit.message'), chr(10), 1) AS message,
       TRY_CAST(json_extract_string(author, '$.date') AS TIMESTAMPTZ) AS committed_at,
       fetched_at
FROM x
