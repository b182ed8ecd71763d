SELECT id AS repo_id, name AS repo_name, owner, stars, forks, language,
       COALESCE(description, 'No description') AS description, url,
       CAST(fetched_at AT TIME ZONE 'UTC' AS DATE) AS fetched_date
FROM raw_repos
