-- Raw feed lines present more than once, equal in all nine columns (nulls equal).
SELECT file_name, line_no, loaded_at, count(*) AS copies
FROM feed_rows
GROUP BY file_name, line_no, product_id, category_id, name, price, change_date, extra, loaded_at
HAVING count(*) > 1
