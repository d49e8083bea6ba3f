-- Distinct stored rows once each, with NaN prices turned into null.
SELECT DISTINCT product_id, category_id, name, CASE WHEN isnan(price) THEN NULL ELSE price END AS price,
       date, batch_id, loaded_at
FROM price_store
