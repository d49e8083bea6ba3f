-- Mean non-NaN price per date and category over the report window.
SELECT date AS time_period, category_id,
       avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS avg_price
FROM price_store
WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15'
GROUP BY 1, 2
