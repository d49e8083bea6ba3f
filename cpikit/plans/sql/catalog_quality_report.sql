-- Catalog rule breaks: repeated product codes, null or unknown categories, null names.
WITH codes AS (SELECT DISTINCT category_id FROM category_tree WHERE hierarchy = '3'),
dup AS (SELECT product_id, count(*) AS n FROM product_catalog GROUP BY product_id)
SELECT 'duplicate_product_id' AS rule, CAST(coalesce((SELECT sum(n) FROM dup WHERE n > 1), 0) AS BIGINT) AS rows
UNION ALL SELECT 'null_category', count(*) FROM product_catalog WHERE category_id IS NULL
UNION ALL SELECT 'unknown_category', count(*) FROM product_catalog
  WHERE category_id IS NOT NULL AND category_id NOT IN (SELECT category_id FROM codes)
UNION ALL SELECT 'null_name', count(*) FROM product_catalog WHERE name IS NULL
