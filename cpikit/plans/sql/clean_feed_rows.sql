-- Typed observations from raw feed rows: codes present, a plain decimal price above 0, a real date.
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
)
SELECT file_name, line_no, loaded_at, product_id, category_id,
       CASE WHEN name IS NULL OR name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name,
       p AS price, d AS date
FROM flagged WHERE reason IS NULL
