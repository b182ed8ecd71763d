WITH a AS (SELECT * FROM api_responses WHERE attempt BETWEEN 1 AND 3),
e AS (SELECT *, min(CASE WHEN status IN (200, 404) THEN attempt END) OVER (PARTITION BY request_id) AS endat FROM a),
c AS (SELECT *, CASE WHEN status NOT IN (200, 404) THEN
                  CASE WHEN status IN (401, 403) AND contains(lower(body), 'rate limit') THEN COALESCE(retry_after, 60)
                       ELSE CAST(pow(2, attempt - 1) AS BIGINT) END END AS w
      FROM e WHERE endat IS NULL OR attempt <= endat),
r AS (SELECT request_id, max(run_id) AS run_id, count(*) AS attempts, bool_or(status = 200) AS ok, COALESCE(sum(w), 0) AS w
      FROM c GROUP BY request_id),
g AS (SELECT run_id, count(DISTINCT request_id) AS requests, count(*) FILTER (WHERE NOT ok) AS failed,
             sum(attempts) AS attempts, sum(w) AS w FROM r GROUP BY run_id)
SELECT l.run_id, l.status, l.trigger, (epoch_us(l.finished_at) - epoch_us(l.started_at)) / 1e6 AS duration_seconds,
       COALESCE(g.requests, 0) AS requests, COALESCE(g.failed, 0) AS failed_requests,
       CAST(COALESCE(g.attempts, 0) AS BIGINT) AS attempts, CAST(COALESCE(g.w, 0) AS BIGINT) AS wait_seconds
FROM load_runs l LEFT JOIN g ON g.run_id = l.run_id
WHERE l.started_at >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
