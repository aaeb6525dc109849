-- Order lines joined to their order and place; times as UTC timestamps.
SELECT o.id AS order_id,
       make_timestamp(o.created * 1000000) AS order_created,
       o.place_id,
       o.status AS order_status,
       i.id AS line_id,
       make_timestamp(i.created * CASE WHEN i.created >= 100000000000 THEN 1000 ELSE 1000000 END) AS line_created,
       i.title AS item_title,
       i.item_id,
       i.status AS line_status,
       p.title AS place_title
FROM shop_orders o
JOIN order_items i ON o.id = i.order_id
JOIN places p ON o.place_id = p.id
