-- Series with at least 20 weeks of sales, with the observed spine's length and last week.
WITH w AS (
  SELECT o.place_id, i.item_id,
         CAST(date_trunc('week', make_timestamp(o.created * 1000000)) AS DATE) AS week_starting,
         count(*) AS total_orders
  FROM shop_orders o
  JOIN order_items i ON o.id = i.order_id
  JOIN places p ON o.place_id = p.id
  WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
  GROUP BY ALL
)
SELECT place_id, item_id,
       count(*) FILTER (WHERE total_orders > 0) AS nonzero_weeks,
       (SELECT count(DISTINCT week_starting) FROM w) AS training_data_points,
       (SELECT max(week_starting) FROM w) AS last_week
FROM w
GROUP BY place_id, item_id
HAVING count(*) FILTER (WHERE total_orders > 0) >= 20
