-- Fulfilled lines per series in its latest Sunday-based week since 2024-12-02 (as of 2024-12-30, 4 weeks back).
WITH c AS (
  SELECT o.place_id, i.item_id,
         year(make_timestamp(o.created * 1000000)) AS y,
         CAST(strftime(make_timestamp(o.created * 1000000), '%U') AS INTEGER) AS wk,
         count(*) AS n
  FROM shop_orders o
  JOIN order_items i ON o.id = i.order_id
  WHERE i.status = 'Fulfilled' AND o.place_id IS NOT NULL AND i.item_id IS NOT NULL
    AND o.created >= epoch(TIMESTAMP '2024-12-02 00:00:00')
  GROUP BY ALL
)
SELECT place_id, item_id,
       arg_max(n, y * 100 + wk) AS current_weekly_orders,
       arg_max(CAST(y AS VARCHAR) || '-W' || lpad(CAST(wk AS VARCHAR), 2, '0'), y * 100 + wk) AS latest_week
FROM c
GROUP BY place_id, item_id
