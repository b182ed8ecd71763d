SELECT id, repo_name, title, state, created_at, CAST(NULL AS TIMESTAMPTZ) AS closed_at,
       TIMESTAMPTZ '2026-07-01 00:00:00+00' AS fetched_at
FROM legacy_issues
