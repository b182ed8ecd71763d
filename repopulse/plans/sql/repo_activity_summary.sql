WITH r AS (SELECT DISTINCT id AS repo_id, name AS repo_name, owner, stars FROM raw_repos),
fc AS (SELECT r.repo_id, c.author_name FROM raw_commits c JOIN r ON c.repo_name = r.repo_name),
fi AS (SELECT r.repo_id, i.closed_at FROM raw_issues i JOIN r ON i.repo_name = r.repo_name)
SELECT r.repo_id, r.repo_name, r.owner, r.stars,
       (SELECT count(*) FROM fc WHERE fc.repo_id = r.repo_id) AS commits,
       (SELECT count(DISTINCT author_name) FROM fc WHERE fc.repo_id = r.repo_id) AS authors,
       (SELECT count(*) FROM fi WHERE fi.repo_id = r.repo_id AND closed_at IS NOT NULL) AS closed_issues,
       (SELECT count(*) FROM fi WHERE fi.repo_id = r.repo_id AND closed_at IS NULL) AS open_issues
FROM r
