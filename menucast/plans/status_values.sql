-- Distinct order and line statuses as recorded, with row counts.
SELECT 'shop_orders' AS source, status, count(*) AS rows FROM shop_orders GROUP BY status
UNION ALL
SELECT 'order_items' AS source, status, count(*) AS rows FROM order_items GROUP BY status
