-- Lines per place, item and UTC Monday of the order time, all line statuses.
SELECT o.place_id, i.item_id,
       CAST(date_trunc('week', make_timestamp(o.created * 1000000)) AS DATE) AS week_starting,
       count(*) AS total_orders
FROM shop_orders o
JOIN order_items i ON o.id = i.order_id
JOIN places p ON o.place_id = p.id
WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
GROUP BY ALL
