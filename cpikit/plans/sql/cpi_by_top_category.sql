-- Monthly sub-index per root of the parent chain of each level-3 term, rebased to each root's first month.
WITH RECURSIVE p AS (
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
), parents AS (SELECT category_id AS id, min(parent_id) AS parent FROM category_tree GROUP BY category_id),
chain AS (
  SELECT id, id AS cur, parent, [id] AS path, 0 AS depth FROM parents
  UNION ALL
  SELECT c.id, p.id, p.parent, list_prepend(p.id, c.path), c.depth + 1
  FROM chain c JOIN parents p ON c.parent = p.id
  WHERE NOT list_contains(c.path, p.id)
),
ends AS (SELECT * FROM chain QUALIFY row_number() OVER (PARTITION BY id ORDER BY depth DESC) = 1),
anc AS (
  SELECT e.id AS category_id,
         CASE WHEN e.parent IS NULL THEN 'root'
              WHEN list_contains(e.path, e.parent) THEN 'cycle'
              WHEN e.parent NOT IN (SELECT id FROM parents) THEN 'orphan'
              ELSE 'cycle' END AS status,
         e.cur, e.depth, e.path
  FROM ends e
),
s AS (
  SELECT a.cur AS root_id, tm.t,
         coalesce(sum(CASE WHEN tm.weight IS NOT NULL AND tm.r IS NOT NULL THEN tm.weight * tm.r END), 0)
           / NULLIF(sum(tm.weight), 0) AS cpi
  FROM terms_month tm JOIN anc a ON tm.category_id = a.category_id AND a.status <> 'cycle'
  GROUP BY 1, 2
)
SELECT root_id, t AS time_period_month, cpi,
       100 * cpi / NULLIF(first_value(cpi) OVER (PARTITION BY root_id ORDER BY t
                                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) AS cpi_index
FROM s
