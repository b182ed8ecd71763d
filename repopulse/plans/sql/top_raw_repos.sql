SELECT CAST(row_number() OVER (ORDER BY stars DESC NULLS FIRST, id ASC) AS INTEGER) AS rank,
       id, name, owner, stars, forks, language, description, url, fetched_at
FROM raw_repos
ORDER BY rank
LIMIT 10
