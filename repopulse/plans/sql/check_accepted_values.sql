SELECT state AS value, count(*) AS occurrences
FROM raw_issues
WHERE state IS NOT NULL AND state NOT IN ('open', 'closed')
GROUP BY state
