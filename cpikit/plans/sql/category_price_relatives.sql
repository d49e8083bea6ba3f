-- Terms of the monthly index: month means joined with base prices and every weight row.
WITH p AS (
  SELECT category_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, date FROM price_store
),
base AS (
  SELECT category_id, avg(price) AS base_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17' GROUP BY category_id
),
per AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS time_period, category_id, avg(price) AS avg_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY 1, 2
),
w AS (
  SELECT category_id,
         CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
)
SELECT per.time_period, per.category_id, per.avg_price, base.base_price, w.weight,
       100 * per.avg_price / NULLIF(base.base_price, 0) AS price_index
FROM per JOIN base ON per.category_id = base.category_id JOIN w ON per.category_id = w.category_id
