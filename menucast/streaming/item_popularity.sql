-- Per item over events with positive price and quantity: total quantity and distinct buyers.
SELECT item_id, sum(quantity) AS total_purchases, count(DISTINCT user_id) AS unique_users
FROM user_events
WHERE original_price > 0 AND quantity > 0 AND item_id IS NOT NULL
GROUP BY item_id
