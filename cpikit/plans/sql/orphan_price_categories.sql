-- Stored rows whose category code matches no level-3 category (null is a group), per code.
SELECT category_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM price_store
WHERE category_id IS NULL
   OR category_id NOT IN (SELECT category_id FROM category_tree WHERE hierarchy = '3')
GROUP BY category_id
