WITH a AS (SELECT * FROM api_responses WHERE attempt BETWEEN 1 AND 3),
e AS (SELECT *, min(CASE WHEN status IN (200, 404) THEN attempt END) OVER (PARTITION BY request_id) AS endat FROM a),
c AS (SELECT * FROM e WHERE endat IS NULL OR attempt <= endat),
r AS (SELECT request_id, max(run_id) AS run_id, max(endpoint) AS endpoint, max(owner) AS owner, max(repo) AS repo,
             max(page) AS page, bool_or(status = 200) AS ok,
             max(CASE WHEN status = 200 THEN body END) AS body,
             max(CASE WHEN status = 200 THEN requested_at END) AS fetched_at
      FROM c GROUP BY request_id),
p AS (SELECT r.*, ok AND json_valid(body) AND json_type(body) = 'OBJECT'
                  AND json_type(json_extract(body, '$.items')) = 'ARRAY'
                  AND json_array_length(json_extract(body, '$.items')) > 0 AS u,
             row_number() OVER (PARTITION BY run_id ORDER BY page) AS seq
      FROM r WHERE endpoint = 'search'),
w AS (SELECT *, min(CASE WHEN u THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY page ROWS UNBOUNDED PRECEDING) AS allu FROM p),
k AS (SELECT *, json_extract(body, '$.items') AS items FROM w WHERE allu = 1 AND page = seq),
b AS (SELECT *, COALESCE(sum(json_array_length(items)) OVER (PARTITION BY run_id ORDER BY page ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS before FROM k),
i AS (SELECT b.run_id, b.page, b.before, b.fetched_at, unnest(range(CAST(json_array_length(b.items) AS BIGINT))) AS position, b.items FROM b),
t AS (SELECT i.*, json_extract(items, '$[' || position || ']') AS it FROM i JOIN load_runs l ON l.run_id = i.run_id
      WHERE i.before + i.position < l.num_repos)
SELECT run_id, CAST(page AS INTEGER) AS page, CAST(position AS INTEGER) AS position,
       CAST(json_extract(it, '$.id') AS BIGINT) AS id, json_extract_string(it, '$.name') AS name,
       json_extract_string(it, '$.owner.login') AS owner, CAST(json_extract(it, '$.stargazers_count') AS INTEGER) AS stars,
       CAST(json_extract(it, '$.forks_count') AS INTEGER) AS forks, json_extract_string(it, '$.language') AS language,
       json_extract_string(it, '$.description') AS description, json_extract_string(it, '$.html_url') AS url, fetched_at
FROM t
