-- Every series on every week in which any series sold, zero-filled.
WITH w AS (
  SELECT o.place_id, i.item_id,
         CAST(date_trunc('week', make_timestamp(o.created * 1000000)) AS DATE) AS week_starting,
         count(*) AS total_orders
  FROM shop_orders o
  JOIN order_items i ON o.id = i.order_id
  JOIN places p ON o.place_id = p.id
  WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
  GROUP BY ALL
),
series AS (SELECT DISTINCT place_id, item_id FROM w),
spine AS (SELECT DISTINCT week_starting FROM w)
SELECT s.place_id, s.item_id, sp.week_starting, coalesce(w.total_orders, 0) AS total_orders
FROM series s CROSS JOIN spine sp
LEFT JOIN w ON w.place_id = s.place_id AND w.item_id = s.item_id AND w.week_starting = sp.week_starting
