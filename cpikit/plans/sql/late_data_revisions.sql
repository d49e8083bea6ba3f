-- Monthly index from rows loaded within one day of their date versus from all rows, and the revision in percent.
WITH w AS (
  SELECT category_id,
         CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
),
p AS (
  SELECT 'final' AS v, category_id, CASE WHEN isnan(price) THEN NULL ELSE price END AS price, date FROM price_store
  UNION ALL
  SELECT 'first', category_id, CASE WHEN isnan(price) THEN NULL ELSE price END, date FROM price_store
  WHERE CAST(loaded_at AS DATE) - date <= 1
),
base AS (
  SELECT v, category_id, avg(price) AS base_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17' GROUP BY v, category_id
),
per AS (
  SELECT v, CAST(date_trunc('month', date) AS DATE) AS t, category_id, avg(price) AS avg_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY 1, 2, 3
),
terms AS (
  SELECT per.v, per.t, w.weight, 100 * per.avg_price / NULLIF(base.base_price, 0) AS r
  FROM per JOIN base ON per.v = base.v AND per.category_id = base.category_id
  JOIN w ON per.category_id = w.category_id
),
s AS (
  SELECT v, t, coalesce(sum(CASE WHEN weight IS NOT NULL AND r IS NOT NULL THEN weight * r END), 0)
               / NULLIF(sum(weight), 0) AS cpi
  FROM terms GROUP BY v, t
)
SELECT f.t AS time_period_month, o.cpi AS cpi_first, f.cpi AS cpi_final,
       100 * (f.cpi / NULLIF(o.cpi, 0) - 1) AS revision_pct
FROM (SELECT * FROM s WHERE v = 'final') f LEFT JOIN (SELECT * FROM s WHERE v = 'first') o ON f.t = o.t
