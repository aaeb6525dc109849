-- Fulfilled lines per place and week, each at the latest price paid for its item until then.
WITH l AS (
  SELECT id, any_value(order_id) AS order_id, any_value(item_id) AS item_id FROM order_items GROUP BY id
  HAVING bool_or(status = 'Fulfilled') AND count(DISTINCT coalesce(CAST(item_id AS VARCHAR), '-') || '/' || coalesce(CAST(order_id AS VARCHAR), '-')) = 1
),
o AS (
  SELECT id, any_value(place_id) AS place_id, any_value(created) AS created FROM shop_orders GROUP BY id
  HAVING count(DISTINCT coalesce(CAST(place_id AS VARCHAR), '-') || '/' || coalesce(CAST(created AS VARCHAR), '-')) = 1
),
line AS (
  SELECT l.id, l.item_id, o.place_id, make_timestamptz(o.created * 1000000) AS t
  FROM l JOIN o ON o.id = l.order_id
  WHERE l.item_id IS NOT NULL AND o.created <> 0 AND o.place_id IN (SELECT id FROM places)
),
price AS (
  SELECT item_id, CAST(event_time AS TIMESTAMPTZ) AS t, max(original_price) AS price FROM user_events
  WHERE original_price > 0 AND quantity > 0 AND event_time IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT line.place_id, CAST(date_trunc('week', line.t AT TIME ZONE 'UTC') AS DATE) AS week_starting, count(*) AS lines,
       count(*) - count(price) AS unpriced_lines, CAST(coalesce(sum(price), 0) AS DECIMAL(38, 2)) AS revenue
FROM line ASOF LEFT JOIN price ON line.item_id = price.item_id AND line.t >= price.t
GROUP BY ALL
