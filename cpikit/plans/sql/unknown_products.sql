-- Stored product codes missing from the catalog, with their row counts.
SELECT product_id, count(*) AS rows FROM price_store
WHERE product_id NOT IN (SELECT product_id FROM product_catalog WHERE product_id IS NOT NULL)
GROUP BY product_id
