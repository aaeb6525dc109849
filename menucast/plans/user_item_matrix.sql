-- Quantity per shopper and item over clean events.
SELECT user_id, item_id, sum(quantity) AS total_purchases
FROM user_events
WHERE original_price > 0 AND quantity > 0 AND user_id IS NOT NULL AND item_id IS NOT NULL
GROUP BY user_id, item_id
