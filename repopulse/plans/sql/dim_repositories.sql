SELECT DISTINCT id AS repo_id, name AS repo_name, owner, stars, language,
       COALESCE(description, 'No description') AS description, url
FROM raw_repos
