-- Purchase events with positive price and quantity, profile defaults and exact spend.
SELECT user_id, item_id, quantity, original_price, event_time,
       coalesce(age_group, 'Unknown') AS age_group,
       coalesce(area, 'Unknown') AS area,
       coalesce(gender, 'Unknown') AS gender,
       coalesce(country, 'Unknown') AS country,
       coalesce(orders_count, 0) AS orders_count,
       CAST(original_price * quantity AS DECIMAL(38, 2)) AS total_spent
FROM user_events
WHERE original_price > 0 AND quantity > 0
