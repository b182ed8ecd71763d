SELECT sha, repo_name, author_name, left(message, 200) AS message_preview,
       CAST(length(message) AS INTEGER) AS message_length, committed_at
FROM raw_commits
