WITH a AS (SELECT * FROM api_responses WHERE attempt BETWEEN 1 AND 3),
e AS (SELECT *, min(CASE WHEN status IN (200, 404) THEN attempt END) OVER (PARTITION BY request_id) AS endat FROM a),
c AS (SELECT *, status NOT IN (200, 404) AS failed,
             CASE WHEN status NOT IN (200, 404) THEN
                  CASE WHEN status IN (401, 403) AND contains(lower(body), 'rate limit') THEN COALESCE(retry_after, 60)
                       ELSE CAST(pow(2, attempt - 1) AS BIGINT) END END AS w
      FROM e WHERE endat IS NULL OR attempt <= endat)
SELECT request_id, max(run_id) AS run_id, max(endpoint) AS endpoint, max(owner) AS owner, max(repo) AS repo,
       max(page) AS page, CAST(count(*) AS INTEGER) AS attempts, arg_max(status, attempt) AS final_status,
       CASE WHEN bool_or(status = 200) THEN 'ok' WHEN bool_or(status = 404) THEN 'not_found'
            WHEN count(*) FILTER (WHERE failed) >= 3 THEN 'exhausted' ELSE 'incomplete' END AS outcome,
       CAST(COALESCE(sum(w), 0) AS BIGINT) AS wait_seconds,
       max(CASE WHEN status = 200 THEN body END) AS body
FROM c GROUP BY request_id
