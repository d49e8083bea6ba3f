-- Files with more than one delivery (distinct loaded_at), with the first and last delivery sizes.
WITH d AS (SELECT file_name, loaded_at, count(*) AS n FROM feed_rows GROUP BY 1, 2)
SELECT file_name, count(*) AS deliveries, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at,
       arg_min(n, loaded_at) AS rows_first, arg_max(n, loaded_at) AS rows_last
FROM d GROUP BY file_name HAVING count(*) > 1
