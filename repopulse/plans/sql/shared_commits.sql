WITH a AS (SELECT sha, repo_name FROM raw_commits UNION ALL SELECT sha, repo_name FROM commit_fetches),
g AS (SELECT sha, list_sort(list(DISTINCT repo_name) FILTER (WHERE repo_name IS NOT NULL)) AS repo_names
      FROM a GROUP BY sha HAVING count(DISTINCT repo_name) >= 2),
firstf AS (SELECT sha, first(repo_name ORDER BY run_id, batch_pos) AS rn FROM commit_fetches GROUP BY sha)
SELECT g.sha, g.repo_names,
       CASE WHEN r.sha IS NOT NULL THEN r.repo_name ELSE firstf.rn END AS credited_repo
FROM g LEFT JOIN raw_commits r ON r.sha = g.sha LEFT JOIN firstf ON firstf.sha = g.sha
