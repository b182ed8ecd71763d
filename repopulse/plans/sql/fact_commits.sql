WITH c AS (SELECT *, CAST(committed_at AT TIME ZONE 'UTC' AS DATE) AS date_day FROM raw_commits),
r AS (SELECT DISTINCT id AS repo_id, name AS repo_name, owner, stars, language,
             COALESCE(description, 'No description') AS description, url FROM raw_repos)
SELECT c.sha, c.repo_name, c.author_name, r.repo_id, c.committed_at, c.date_day,
       CAST(strftime(c.date_day, '%Y%m%d') AS INTEGER) AS date_key,
       CAST(length(c.message) AS INTEGER) AS message_length
FROM c LEFT JOIN r ON c.repo_name = r.repo_name
