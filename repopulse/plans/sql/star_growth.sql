WITH f AS (SELECT DISTINCT * FROM repo_fetches WHERE stars IS NOT NULL),
a AS (SELECT id,
             first(stars ORDER BY run_id, batch_pos) AS first_stars,
             first(stars ORDER BY run_id DESC, batch_pos DESC) AS last_stars,
             first(fetched_at ORDER BY run_id, batch_pos) AS t0,
             first(fetched_at ORDER BY run_id DESC, batch_pos DESC) AS t1
      FROM f GROUP BY id)
SELECT id, first_stars, last_stars, CAST(last_stars AS BIGINT) - first_stars AS growth,
       (epoch_us(t1) - epoch_us(t0)) / 86400e6 AS days,
       CASE WHEN epoch_us(t1) <> epoch_us(t0)
            THEN (CAST(last_stars AS BIGINT) - first_stars) / ((epoch_us(t1) - epoch_us(t0)) / 86400e6) END AS stars_per_day
FROM a
