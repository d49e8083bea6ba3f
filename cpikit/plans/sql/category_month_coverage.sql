-- Per month: weighted codes with a row that month and a non-null base price, and their weight share.
WITH p AS (
  SELECT category_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, date FROM price_store
),
base AS (
  SELECT category_id, avg(price) AS base_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17' GROUP BY category_id
),
w AS (
  SELECT category_id, parent_id,
         CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
),
per_month AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS t, category_id, avg(price) AS avg_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY 1, 2
),
per_day AS (
  SELECT date AS t, category_id, avg(price) AS avg_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY 1, 2
),
terms_month AS (
  SELECT per_month.t, per_month.category_id, w.parent_id, per_month.avg_price, base.base_price, w.weight,
         100 * per_month.avg_price / NULLIF(base.base_price, 0) AS r
  FROM per_month JOIN base ON per_month.category_id = base.category_id JOIN w ON per_month.category_id = w.category_id
),
terms_day AS (
  SELECT per_day.t, per_day.category_id, base.base_price, w.weight,
         100 * per_day.avg_price / NULLIF(base.base_price, 0) AS r
  FROM per_day JOIN base ON per_day.category_id = base.category_id JOIN w ON per_day.category_id = w.category_id
),
s_month AS (
  SELECT t, coalesce(sum(CASE WHEN weight IS NOT NULL AND r IS NOT NULL THEN weight * r END), 0) / NULLIF(sum(weight), 0) AS cpi
  FROM terms_month GROUP BY t
),
s_day AS (
  SELECT t, coalesce(sum(CASE WHEN weight IS NOT NULL AND r IS NOT NULL THEN weight * r END), 0) / NULLIF(sum(weight), 0) AS cpi
  FROM terms_day GROUP BY t
),
monthly AS (
  SELECT t AS time_period_month, cpi,
         100 * cpi / NULLIF(first_value(cpi) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS cpi_index_month
  FROM s_month
),
daily AS (
  SELECT t AS time_period_day, cpi,
         100 * cpi / NULLIF(first_value(cpi) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS cpi_index_day
  FROM s_day
),
ww AS (SELECT category_id, weight FROM w WHERE weight IS NOT NULL),
months AS (SELECT DISTINCT t FROM per_month),
cov AS (
  SELECT pm.t, count(DISTINCT ww.category_id) AS covered, sum(ww.weight) AS wsum
  FROM per_month pm JOIN base b ON pm.category_id = b.category_id AND b.base_price IS NOT NULL
  JOIN ww ON ww.category_id = pm.category_id
  GROUP BY pm.t
)
SELECT months.t AS time_period_month, coalesce(cov.covered, 0) AS covered,
       coalesce(cov.wsum, 0) / NULLIF((SELECT sum(weight) FROM ww), 0) AS weight_share
FROM months LEFT JOIN cov ON months.t = cov.t
