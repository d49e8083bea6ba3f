-- Mean non-NaN price per category over the base year 2025-05-17..2026-05-17.
SELECT category_id,
       avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS base_price
FROM price_store
WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17'
GROUP BY category_id
