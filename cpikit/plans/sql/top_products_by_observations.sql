-- Products ranked by row count (rank = 1 + products with more rows), rank <= 20, with share of all rows.
WITH c AS (SELECT product_id, count(*) AS rows FROM price_store GROUP BY product_id),
r AS (SELECT product_id, rows, rank() OVER (ORDER BY rows DESC) AS rank FROM c)
SELECT product_id, rows, CAST(rank AS BIGINT) AS rank, rows / (SELECT count(*) FROM price_store) AS share
FROM r WHERE rank <= 20
