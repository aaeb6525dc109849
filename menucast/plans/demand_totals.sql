-- Weekly line counts per place and item, per place, per item, and over everything.
WITH w AS (
  SELECT o.place_id, i.item_id, CAST(date_trunc('week', make_timestamp(o.created * 1000000)) AS DATE) AS week_starting
  FROM shop_orders o JOIN order_items i ON i.order_id = o.id JOIN places p ON p.id = o.place_id
  WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
),
per_series AS (SELECT *, count(*) AS n FROM w GROUP BY ALL)
SELECT 'place and item' AS level, place_id, item_id, week_starting, n AS total_orders, 1 AS series FROM per_series
UNION ALL SELECT 'place', place_id, NULL, week_starting, sum(n), count(*) FROM per_series GROUP BY ALL
UNION ALL SELECT 'item', NULL, item_id, week_starting, sum(n), count(*) FROM per_series GROUP BY ALL
UNION ALL SELECT 'all', NULL, NULL, week_starting, sum(n), count(*) FROM per_series GROUP BY ALL
