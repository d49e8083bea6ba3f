-- Row counts of the two dimension tables.
SELECT 'product_catalog' AS table_name, count(*) AS rows FROM product_catalog
UNION ALL SELECT 'category_tree', count(*) FROM category_tree
