-- Mean non-NaN price and row count per product and date.
SELECT product_id, date, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS avg_price,
       count(*) AS observations
FROM price_store GROUP BY product_id, date
