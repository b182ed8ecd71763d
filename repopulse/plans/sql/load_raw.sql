WITH nr AS (SELECT count(DISTINCT id) AS n FROM repo_fetches WHERE id NOT IN (SELECT id FROM raw_repos)),
nc AS (SELECT count(DISTINCT sha) AS n FROM commit_fetches WHERE sha NOT IN (SELECT sha FROM raw_commits)),
ni AS (SELECT count(DISTINCT id) AS n FROM issue_fetches WHERE id NOT IN (SELECT id FROM raw_issues))
SELECT 'repos' AS entity, (SELECT count(*) FROM repo_fetches) AS submitted, (SELECT n FROM nr) AS inserted,
       (SELECT count(*) FROM raw_repos) + (SELECT n FROM nr) AS table_rows
UNION ALL
SELECT 'commits', (SELECT count(*) FROM commit_fetches), (SELECT n FROM nc), (SELECT count(*) FROM raw_commits) + (SELECT n FROM nc)
UNION ALL
SELECT 'issues', (SELECT count(*) FROM issue_fetches), (SELECT n FROM ni), (SELECT count(*) FROM raw_issues) + (SELECT n FROM ni)
