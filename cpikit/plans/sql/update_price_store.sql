-- What loading the newest deliveries of feed_updates into the store of feed_rows changes, per file.
WITH deliveries AS (
  SELECT 'stored' AS origin, * FROM feed_rows UNION ALL BY NAME SELECT 'new' AS origin, * FROM feed_updates
),
parsed AS (
  SELECT *,
         CASE WHEN price IS NOT NULL AND price NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND regexp_matches(price, '^ *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *$')
              THEN CAST(regexp_replace(price, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS p,
         CASE WHEN change_date IS NOT NULL AND change_date NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') AND regexp_matches(change_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$|^[0-9]{8}$')
              THEN CAST(try_strptime(change_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']) AS DATE) END AS d
  FROM deliveries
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
SELECT origin, file_name, line_no, loaded_at, product_id, category_id,
       CASE WHEN name IS NULL OR name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'None', 'NaN', 'nan', '-NaN', '-nan', '<NA>', '#N/A', '#N/A N/A', '#NA', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN') THEN NULL ELSE name END AS name,
       p AS price, d AS date
FROM flagged WHERE reason IS NULL
),
latest AS (SELECT origin, file_name, max(loaded_at) AS loaded_at FROM deliveries GROUP BY ALL),
sized AS (
  SELECT l.origin, l.file_name, l.loaded_at, count(c.file_name) AS kept
  FROM latest l LEFT JOIN clean c ON c.origin = l.origin AND c.file_name = l.file_name AND c.loaded_at = l.loaded_at
  GROUP BY ALL
),
compared AS (
  SELECT n.file_name, n.loaded_at, n.kept, s.kept AS stored_kept,
         CASE WHEN s.file_name IS NULL THEN 'added' WHEN n.loaded_at >= s.loaded_at THEN 'replaced' ELSE 'ignored' END AS action
  FROM (FROM sized WHERE origin = 'new') n LEFT JOIN (FROM sized WHERE origin = 'stored') s ON s.file_name = n.file_name
)
SELECT file_name, action, loaded_at,
       CASE WHEN action = 'replaced' THEN stored_kept ELSE 0 END AS rows_removed,
       CASE WHEN action = 'ignored' THEN 0 ELSE kept END AS rows_added
FROM compared
