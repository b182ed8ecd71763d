WITH a AS (SELECT * FROM api_responses WHERE attempt BETWEEN 1 AND 3),
e AS (SELECT *, min(CASE WHEN status IN (200, 404) THEN attempt END) OVER (PARTITION BY request_id) AS endat FROM a),
c AS (SELECT *, status NOT IN (200, 404) AS failed,
             status IN (401, 403) AND contains(lower(body), 'rate limit') AS lim,
             CASE WHEN status NOT IN (200, 404) THEN
                  CASE WHEN status IN (401, 403) AND contains(lower(body), 'rate limit') THEN COALESCE(retry_after, 60)
                       ELSE CAST(pow(2, attempt - 1) AS BIGINT) END END AS w
      FROM e WHERE endat IS NULL OR attempt <= endat),
r AS (SELECT request_id, max(endpoint) AS endpoint, count(*) AS attempts, COALESCE(sum(w), 0) AS w, bool_or(lim) AS lim,
             CASE WHEN bool_or(status = 200) THEN 'ok' WHEN bool_or(status = 404) THEN 'not_found'
                  WHEN count(*) FILTER (WHERE failed) >= 3 THEN 'exhausted' ELSE 'incomplete' END AS outcome
      FROM c GROUP BY request_id)
SELECT endpoint, outcome, count(*) AS requests, CAST(sum(attempts) AS BIGINT) AS attempts,
       CAST(sum(w) AS BIGINT) AS wait_seconds, count(*) FILTER (WHERE lim) AS rate_limited
FROM r GROUP BY 1, 2
