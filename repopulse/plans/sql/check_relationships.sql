WITH r AS (SELECT DISTINCT id AS repo_id, name AS repo_name FROM raw_repos),
fc AS (SELECT r.repo_id, CAST(strftime(CAST(c.committed_at AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_key
       FROM raw_commits c LEFT JOIN r ON c.repo_name = r.repo_name),
fi AS (SELECT r.repo_id, CAST(strftime(CAST(i.created_at AT TIME ZONE 'UTC' AS DATE), '%Y%m%d') AS INTEGER) AS date_key
       FROM raw_issues i LEFT JOIN r ON i.repo_name = r.repo_name),
dd AS (SELECT DISTINCT date_key FROM (SELECT date_key FROM fc UNION ALL SELECT date_key FROM fi))
SELECT 'fact_commits' AS model, 'repo_id' AS column_name, 'dim_repositories.repo_id' AS parent,
       (SELECT count(*) FROM fc WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM r)) AS failures
UNION ALL SELECT 'fact_commits', 'date_key', 'dim_dates.date_key',
       (SELECT count(*) FROM fc WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dd WHERE date_key IS NOT NULL))
UNION ALL SELECT 'fact_issues', 'repo_id', 'dim_repositories.repo_id',
       (SELECT count(*) FROM fi WHERE repo_id IS NOT NULL AND repo_id NOT IN (SELECT repo_id FROM r))
UNION ALL SELECT 'fact_issues', 'date_key', 'dim_dates.date_key',
       (SELECT count(*) FROM fi WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dd WHERE date_key IS NOT NULL))
