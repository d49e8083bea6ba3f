-- Each distinct non-null raw date text and the calendar date it denotes, or null.
SELECT change_date,
       CASE WHEN regexp_matches(change_date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2}|[0-9]{4}/[0-9]{1,2}/[0-9]{1,2})( [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2})?$|^[0-9]{8}$') THEN CAST(try_strptime(change_date, ['%Y-%m-%d', '%Y/%m/%d', '%Y%m%d', '%Y-%m-%d %H:%M:%S', '%Y/%m/%d %H:%M:%S']) AS DATE) END AS date
FROM (SELECT DISTINCT change_date FROM feed_rows WHERE change_date IS NOT NULL)
