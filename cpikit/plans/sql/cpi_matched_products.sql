-- Monthly index from geometric means of each product's price relative to its own base-year mean.
WITH w AS (
  SELECT category_id,
         CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN CAST(trim(weight) AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
),
p AS (SELECT * FROM price_store WHERE price > 0 AND isfinite(price)),
base AS (
  SELECT category_id, product_id, avg(price) AS base FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17' GROUP BY ALL
),
months AS (
  SELECT category_id, product_id, CAST(date_trunc('month', date) AS DATE) AS m, avg(price) AS price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY ALL
),
rel AS (
  SELECT m, category_id, 100 * exp(avg(ln(price / base))) AS relative, count(*) AS items
  FROM months JOIN base USING (category_id, product_id) GROUP BY ALL
),
per_month AS (
  SELECT m, sum(weight * relative) / nullif(sum(weight), 0) AS cpi FROM rel JOIN w USING (category_id)
  WHERE weight IS NOT NULL GROUP BY m
),
n AS (
  SELECT m, sum(items)::BIGINT AS items FROM rel
  WHERE category_id IN (SELECT category_id FROM w WHERE weight IS NOT NULL) GROUP BY m
)
SELECT m AS time_period_month, items, cpi, 100 * cpi / nullif((SELECT cpi FROM per_month ORDER BY m LIMIT 1), 0) AS cpi_index_month
FROM per_month JOIN n USING (m)
