-- Per month of date: rows, bad prices (null, NaN, <= 0), distinct batches, rows loaded over a day late.
SELECT CAST(date_trunc('month', date) AS DATE) AS time_period_month, count(*) AS rows,
       count(*) FILTER (WHERE price IS NULL OR isnan(price) OR price <= 0) AS bad_price,
       count(DISTINCT batch_id) AS batches,
       count(*) FILTER (WHERE CAST(loaded_at AS DATE) > date + 1) AS late
FROM price_store GROUP BY 1
