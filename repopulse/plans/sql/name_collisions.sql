SELECT name AS repo_name, count(DISTINCT id) AS repo_count,
       list_sort(list(DISTINCT id)) AS ids,
       list_sort(list(DISTINCT owner) FILTER (WHERE owner IS NOT NULL)) AS owners
FROM raw_repos WHERE name IS NOT NULL
GROUP BY name HAVING count(DISTINCT id) >= 2
