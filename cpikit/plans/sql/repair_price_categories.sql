-- Stored prices with unknown categories replaced by the catalog's, and where each category comes from.
WITH codes AS (SELECT DISTINCT category_id FROM category_tree WHERE hierarchy = '3'),
listed AS (
  SELECT product_id, min(category_id) AS category_id FROM product_catalog
  WHERE category_id IN (SELECT category_id FROM codes) GROUP BY product_id
)
SELECT p.product_id,
       CASE WHEN c.category_id IS NULL AND l.category_id IS NOT NULL THEN l.category_id ELSE p.category_id END AS category_id,
       p.name, p.price, p.date, p.batch_id, p.loaded_at,
       CASE WHEN c.category_id IS NOT NULL THEN 'store' WHEN l.category_id IS NOT NULL THEN 'catalog' ELSE 'none' END AS source
FROM price_store p
LEFT JOIN codes c ON p.category_id = c.category_id
LEFT JOIN listed l ON p.product_id = l.product_id
