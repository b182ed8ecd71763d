SELECT language, count(*) AS repos, CAST(sum(stars) AS BIGINT) AS total_stars, max(stars) AS max_stars,
       count(*) FILTER (WHERE stars IS NULL) AS null_stars
FROM raw_repos GROUP BY language
