WITH i AS (SELECT created_at, closed_at, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS dopen,
                  CAST(closed_at AT TIME ZONE 'UTC' AS DATE) AS dclose
           FROM raw_issues WHERE created_at IS NOT NULL),
b AS (SELECT min(dopen) AS lo, greatest(max(dopen), max(dclose)) AS hi FROM i),
s AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date_day FROM b)
SELECT s.date_day,
       (SELECT count(*) FROM i WHERE i.dopen = s.date_day) AS opened,
       (SELECT count(*) FROM i WHERE i.dclose = s.date_day) AS closed,
       (SELECT count(*) FROM i WHERE i.dopen <= s.date_day AND (i.dclose IS NULL OR i.dclose > s.date_day)) AS open_at_end
FROM s ORDER BY s.date_day
