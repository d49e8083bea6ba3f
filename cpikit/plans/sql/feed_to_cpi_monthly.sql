-- The monthly index computed over the loaded store (cleaned rows of the newest deliveries).
WITH parsed AS (
  SELECT *,
         CASE WHEN price IS NOT NULL AND price NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND regexp_matches(price, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p,
         CASE WHEN change_date IS NOT NULL AND change_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND regexp_matches(change_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$|^[0-9]{8}$')
              THEN CAST(try_strptime(change_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']) AS DATE) END AS d
  FROM feed_rows
),
flagged AS (
  SELECT *,
         CASE WHEN d IS NULL THEN 'bad_date'
              WHEN p IS NULL OR p <= 0 THEN 'bad_price'
              WHEN product_id IS NULL OR product_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'missing_product_id'
              WHEN category_id IS NULL OR category_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN 'missing_category_id'
         END AS reason
  FROM parsed
),
clean AS (
SELECT file_name, line_no, loaded_at, product_id, category_id,
       CASE WHEN name IS NULL OR name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name,
       p AS price, d AS date
FROM flagged WHERE reason IS NULL
),
latest AS (SELECT file_name, max(loaded_at) AS loaded_at FROM feed_rows GROUP BY file_name),
p AS (
  SELECT c.category_id, c.price, c.date
  FROM clean c JOIN latest l ON c.file_name = l.file_name AND c.loaded_at = l.loaded_at
),
base AS (
  SELECT category_id, avg(price) AS base_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2026-05-17' GROUP BY category_id
),
per AS (
  SELECT CAST(date_trunc('month', date) AS DATE) AS t, category_id, avg(price) AS avg_price FROM p
  WHERE date BETWEEN DATE '2025-05-17' AND DATE '2028-05-15' GROUP BY 1, 2
),
w AS (
  SELECT category_id, CASE WHEN regexp_matches(weight, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$') THEN CAST(regexp_replace(weight, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS weight
  FROM category_tree WHERE hierarchy = '3'
),
terms AS (
  SELECT per.t, w.weight, 100 * per.avg_price / NULLIF(base.base_price, 0) AS r
  FROM per JOIN base ON per.category_id = base.category_id JOIN w ON per.category_id = w.category_id
),
series AS (
  SELECT t, coalesce(sum(CASE WHEN weight IS NOT NULL AND r IS NOT NULL THEN weight * r END), 0)
            / NULLIF(sum(weight), 0) AS cpi
  FROM terms GROUP BY t
)
SELECT t AS time_period_month, cpi,
       100 * cpi / NULLIF(first_value(cpi) OVER (ORDER BY t ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0)
         AS cpi_index_month
FROM series
