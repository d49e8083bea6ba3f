-- Observations and mean price of the index categories in the base year.
SELECT category_id, count(*) AS observations, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS avg_price
FROM price_store
WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17'
  AND category_id IN (SELECT category_id FROM category_tree WHERE hierarchy = '3')
GROUP BY category_id
