-- Each product's last date with a valid positive price, its mean price and row count that day.
WITH v AS (SELECT product_id, date, price FROM price_store WHERE price IS NOT NULL AND NOT isnan(price) AND price > 0),
last AS (SELECT product_id, max(date) AS last_date FROM v GROUP BY product_id)
SELECT v.product_id, l.last_date, avg(v.price) AS last_price, count(*) AS observations
FROM v JOIN last l ON v.product_id = l.product_id AND v.date = l.last_date
GROUP BY v.product_id, l.last_date
