-- Change of each product's positive daily mean price from its previous such day.
WITH d AS (
  SELECT product_id, date, avg(CASE WHEN isnan(price) THEN NULL ELSE price END) AS avg_price
  FROM price_store GROUP BY product_id, date
), k AS (SELECT * FROM d WHERE avg_price > 0)
SELECT product_id, date, avg_price,
       lag(date) OVER (PARTITION BY product_id ORDER BY date) AS prev_date,
       lag(avg_price) OVER (PARTITION BY product_id ORDER BY date) AS prev_price,
       100 * (avg_price / lag(avg_price) OVER (PARTITION BY product_id ORDER BY date) - 1) AS change_pct
FROM k
