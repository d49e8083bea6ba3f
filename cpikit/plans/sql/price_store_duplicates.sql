-- Stored rows present more than once, equal in all seven columns (nulls equal, NaN equal NaN).
SELECT product_id, category_id, name, price, date, batch_id, loaded_at, count(*) AS copies
FROM price_store
GROUP BY product_id, category_id, name, price, date, batch_id, loaded_at
HAVING count(*) > 1
