SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS FIRST, id ASC) AS INTEGER) AS rank,
       id AS repo_id, name AS repo_name, stars
FROM raw_repos
ORDER BY rank
LIMIT 15
