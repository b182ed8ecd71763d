WITH a AS (SELECT * FROM api_responses WHERE attempt BETWEEN 1 AND 3),
e AS (SELECT *, min(CASE WHEN status IN (200, 404) THEN attempt END) OVER (PARTITION BY request_id) AS endat FROM a),
c AS (SELECT * FROM e WHERE endat IS NULL OR attempt <= endat),
r AS (SELECT request_id, max(run_id) AS run_id, max(endpoint) AS endpoint, max(owner) AS owner, max(repo) AS repo,
             max(page) AS page, bool_or(status = 200) AS ok,
             max(CASE WHEN status = 200 THEN body END) AS body,
             max(CASE WHEN status = 200 THEN requested_at END) AS fetched_at
      FROM c GROUP BY request_id),
k AS (SELECT * FROM r WHERE endpoint = 'issues' AND page = 1 AND ok AND json_valid(body) AND json_type(body) = 'ARRAY'),
i AS (SELECT run_id, owner, repo, fetched_at, body, unnest(range(CAST(json_array_length(body) AS BIGINT))) AS position FROM k),
t AS (SELECT i.*, json_extract(body, '$[' || position || ']') AS it FROM i)
SELECT run_id, owner, repo AS repo_name, CAST(position AS INTEGER) AS position,
       CAST(json_extract(it, '$.id') AS BIGINT) AS id, json_extract_string(it, '$.title') AS title,
       json_extract_string(it, '$.state') AS state,
       TRY_CAST(json_extract_string(it, '$.created_at') AS TIMESTAMPTZ) AS created_at,
       TRY_CAST(json_extract_string(it, '$.closed_at') AS TIMESTAMPTZ) AS closed_at,
       fetched_at
FROM t
