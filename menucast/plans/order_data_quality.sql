-- Rows failing each order, line and place check; repeats counted.
WITH o_dist AS (SELECT DISTINCT * FROM shop_orders),
     i_dist AS (SELECT DISTINCT * FROM order_items),
     p_dist AS (SELECT DISTINCT * FROM places)
SELECT 'shop_orders' AS source, 'null_created' AS "check", count(*) FILTER (WHERE created IS NULL) AS rows FROM shop_orders
UNION ALL SELECT 'shop_orders', 'zero_created', count(*) FILTER (WHERE created = 0) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'null_place', count(*) FILTER (WHERE place_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'unknown_place', count(*) FROM shop_orders
  WHERE place_id IS NOT NULL AND place_id NOT IN (SELECT id FROM places WHERE id IS NOT NULL)
UNION ALL SELECT 'shop_orders', 'repeated_row', (SELECT count(*) FROM shop_orders) - (SELECT count(*) FROM o_dist)
UNION ALL SELECT 'shop_orders', 'id_conflict', count(*) FROM (SELECT id FROM o_dist GROUP BY id HAVING count(*) >= 2)
UNION ALL SELECT 'order_items', 'null_item', count(*) FILTER (WHERE item_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'null_order', count(*) FILTER (WHERE order_id IS NULL) FROM order_items
UNION ALL SELECT 'order_items', 'orphan_order', count(*) FROM order_items
  WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT id FROM shop_orders WHERE id IS NOT NULL)
UNION ALL SELECT 'order_items', 'uncatalogued_item', count(*) FROM order_items
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM menu_catalog WHERE item_id IS NOT NULL)
UNION ALL SELECT 'order_items', 'repeated_row', (SELECT count(*) FROM order_items) - (SELECT count(*) FROM i_dist)
UNION ALL SELECT 'order_items', 'id_conflict', count(*) FROM (SELECT id FROM i_dist GROUP BY id HAVING count(*) >= 2)
UNION ALL SELECT 'places', 'repeated_row', (SELECT count(*) FROM places) - (SELECT count(*) FROM p_dist)
UNION ALL SELECT 'places', 'id_conflict', count(*) FROM (SELECT id FROM p_dist GROUP BY id HAVING count(*) >= 2)
