WITH layout(table_name, position, column_name, data_type) AS (VALUES
  ('raw_repos', 1, 'id', 'bigint'), ('raw_repos', 2, 'name', 'string'), ('raw_repos', 3, 'owner', 'string'),
  ('raw_repos', 4, 'stars', 'int'), ('raw_repos', 5, 'forks', 'int'), ('raw_repos', 6, 'language', 'string'),
  ('raw_repos', 7, 'description', 'string'), ('raw_repos', 8, 'url', 'string'), ('raw_repos', 9, 'fetched_at', 'timestamp'),
  ('raw_commits', 1, 'sha', 'string'), ('raw_commits', 2, 'repo_name', 'string'), ('raw_commits', 3, 'author_name', 'string'),
  ('raw_commits', 4, 'message', 'string'), ('raw_commits', 5, 'committed_at', 'timestamp'), ('raw_commits', 6, 'fetched_at', 'timestamp'),
  ('raw_issues', 1, 'id', 'bigint'), ('raw_issues', 2, 'repo_name', 'string'), ('raw_issues', 3, 'title', 'string'),
  ('raw_issues', 4, 'state', 'string'), ('raw_issues', 5, 'created_at', 'timestamp'), ('raw_issues', 6, 'closed_at', 'timestamp'),
  ('raw_issues', 7, 'fetched_at', 'timestamp')),
n AS (SELECT 'raw_repos' AS t, count(*) AS c FROM raw_repos UNION ALL SELECT 'raw_commits', count(*) FROM raw_commits
      UNION ALL SELECT 'raw_issues', count(*) FROM raw_issues)
SELECT l.table_name, CAST(l.position AS INTEGER) AS position, l.column_name, l.data_type, n.c AS row_count
FROM layout l JOIN n ON n.t = l.table_name
