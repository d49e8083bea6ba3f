-- Per date and category: sum and count of non-NaN prices, and all rows.
SELECT date, category_id,
       sum(CASE WHEN isnan(price) THEN NULL ELSE price END) AS price_sum,
       count(CASE WHEN isnan(price) THEN NULL ELSE price END) AS price_count,
       count(*) AS row_count
FROM price_store GROUP BY date, category_id
