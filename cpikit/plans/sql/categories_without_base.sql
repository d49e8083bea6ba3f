-- Level-3 codes without base-year rows, or whose base-year prices are all null or NaN.
WITH codes AS (SELECT DISTINCT category_id FROM category_tree WHERE hierarchy = '3'),
b AS (
  SELECT category_id, count(*) AS n, count(CASE WHEN isnan(price) THEN NULL ELSE price END) AS priced
  FROM price_store WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17' GROUP BY category_id
),
r AS (
  SELECT category_id, count(*) AS n FROM price_store
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY category_id
)
SELECT c.category_id, CASE WHEN b.n IS NULL THEN 'no_rows' ELSE 'null_prices' END AS reason,
       coalesce(r.n, 0) AS report_rows
FROM codes c LEFT JOIN b ON c.category_id = b.category_id LEFT JOIN r ON c.category_id = r.category_id
WHERE b.n IS NULL OR b.priced = 0
