SELECT sha, repo_name, author_name, message, committed_at, TIMESTAMPTZ '2026-07-01 00:00:00+00' AS fetched_at
FROM legacy_commits
