-- Calendar year, Sunday-based week number and label of each order time.
SELECT id,
       CAST(year(make_timestamp(created * 1000000)) AS INTEGER) AS year,
       CAST(strftime(make_timestamp(created * 1000000), '%U') AS INTEGER) AS week_number,
       strftime(make_timestamp(created * 1000000), '%Y') || '-W' || strftime(make_timestamp(created * 1000000), '%U') AS week_label
FROM shop_orders
WHERE created IS NOT NULL
