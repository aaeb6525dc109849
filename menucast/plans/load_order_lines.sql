-- One row per line id, with the first reason that makes the line unusable.
WITH l AS (
    SELECT id, any_value(order_id) AS order_id, any_value(item_id) AS item_id,
           count(DISTINCT (coalesce(CAST(item_id AS VARCHAR), '-') || '/' || coalesce(CAST(order_id AS VARCHAR), '-'))) > 1 AS bad,
           coalesce(bool_or(status = 'Fulfilled'), false) AS fulfilled
    FROM order_items GROUP BY id
), o AS (
    SELECT id, any_value(place_id) AS place_id, any_value(created) AS created,
           count(DISTINCT (coalesce(CAST(place_id AS VARCHAR), '-') || '/' || coalesce(CAST(created AS VARCHAR), '-'))) > 1 AS bad
    FROM shop_orders GROUP BY id
), r AS (
    SELECT l.*, o.place_id, o.created,
           CASE WHEN l.bad THEN 'line_conflict' WHEN l.item_id IS NULL THEN 'no_item' WHEN o.id IS NULL THEN 'no_order'
                WHEN o.bad THEN 'order_conflict' WHEN o.created IS NULL OR o.created = 0 THEN 'no_time'
                WHEN o.place_id IS NULL OR o.place_id NOT IN (SELECT id FROM places) THEN 'no_place' END AS reason
    FROM l LEFT JOIN o ON o.id = l.order_id
)
SELECT id AS line_id, CASE WHEN reason IS NULL THEN order_id END AS order_id, CASE WHEN reason IS NULL THEN item_id END AS item_id,
       CASE WHEN reason IS NULL THEN place_id END AS place_id,
       CASE WHEN reason IS NULL THEN make_timestamp(created * 1000000) END AS order_created, fulfilled, reason
FROM r
