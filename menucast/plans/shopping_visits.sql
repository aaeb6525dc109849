-- Purchases of a shopper with pauses of less than three hours between them.
WITH e AS (
  SELECT user_id, event_time, quantity, original_price * quantity AS spent,
         coalesce(event_time - lag(event_time) OVER w >= INTERVAL 3 HOUR, true) AS starts
  FROM user_events
  WHERE original_price > 0 AND quantity > 0 AND user_id IS NOT NULL AND event_time IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY event_time)
),
v AS (SELECT *, sum(starts::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM e)
SELECT user_id, visit, min(event_time) AS started_at, max(event_time) AS ended_at, count(*) AS purchases,
       sum(quantity) AS quantity, sum(spent) AS total_spent
FROM v GROUP BY ALL
