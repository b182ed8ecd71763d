SELECT (SELECT count(*) FROM raw_repos) AS repos,
       (SELECT count(*) FROM raw_commits) AS commits,
       (SELECT count(*) FROM raw_issues) AS issues
