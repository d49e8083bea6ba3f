-- Category-weighted daily index: weighted mean of price relatives, rebased to the earliest day.
WITH p AS (
  SELECT category_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, date FROM price_store
),
base AS (
  SELECT category_id, avg(price) AS base_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17' GROUP BY category_id
),
per AS (
  SELECT date AS t, category_id, avg(price) AS avg_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY 1, 2
),
w AS (
  SELECT category_id,
         CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
),
terms AS (
  SELECT per.t, w.weight, 100 * per.avg_price / NULLIF(base.base_price, 0) AS r
  FROM per JOIN base ON per.category_id = base.category_id JOIN w ON per.category_id = w.category_id
),
series AS (
  SELECT t, coalesce(sum(CASE WHEN weight IS NOT NULL AND r IS NOT NULL THEN weight * r END), 0)
            / NULLIF(sum(weight), 0) AS cpi
  FROM terms GROUP BY t
)
SELECT t AS time_period_day, cpi,
       100 * cpi / NULLIF(first_value(cpi) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)
         AS cpi_index_day
FROM series
