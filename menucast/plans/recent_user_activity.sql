-- Raw events of the 30 days before 2024-12-30 00:00 UTC, summarized per shopper.
SELECT user_id,
       count(DISTINCT item_id) AS unique_items_purchased,
       coalesce(sum(quantity), 0) AS total_quantity,
       CAST(coalesce(sum(quantity * original_price), 0) AS DECIMAL(38, 2)) AS total_spent,
       CAST(avg(original_price) AS DOUBLE) AS avg_item_price,
       max(event_time) AS last_purchase_date,
       coalesce(last(age_group ORDER BY event_time, age_group) FILTER (WHERE age_group IS NOT NULL), 'Unknown') AS age_group,
       coalesce(last(area ORDER BY event_time, area) FILTER (WHERE area IS NOT NULL), 'Unknown') AS area,
       coalesce(last(gender ORDER BY event_time, gender) FILTER (WHERE gender IS NOT NULL), 'Unknown') AS gender,
       coalesce(last(country ORDER BY event_time, country) FILTER (WHERE country IS NOT NULL), 'Unknown') AS country,
       coalesce(last(orders_count ORDER BY event_time, orders_count) FILTER (WHERE orders_count IS NOT NULL), 0) AS total_orders
FROM user_events
WHERE user_id IS NOT NULL AND event_time >= TIMESTAMPTZ '2024-11-30 00:00:00+00'
GROUP BY user_id
