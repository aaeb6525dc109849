-- Pairs of items in the same fulfilled orders, with their lift.
WITH line AS (
    SELECT DISTINCT order_id, item_id FROM order_items
    WHERE status = 'Fulfilled' AND order_id IS NOT NULL AND item_id IS NOT NULL
), item AS (SELECT item_id, count(*) AS n FROM line GROUP BY item_id),
pair AS (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS n
    FROM line a JOIN line b ON a.order_id = b.order_id AND a.item_id < b.item_id GROUP BY ALL
)
SELECT item_a, item_b, pair.n AS orders_together, a.n AS orders_a, b.n AS orders_b,
       CAST(pair.n AS DOUBLE) * (SELECT count(DISTINCT order_id) FROM line) / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM pair JOIN item a ON a.item_id = item_a JOIN item b ON b.item_id = item_b
