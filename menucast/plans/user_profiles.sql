-- One profile per shopper: codes and order count of the earliest clean event, and total spend.
WITH clean AS (
  SELECT user_id, event_time,
         coalesce(age_group, 'Unknown') AS age_group, coalesce(area, 'Unknown') AS area,
         coalesce(gender, 'Unknown') AS gender, coalesce(country, 'Unknown') AS country,
         coalesce(orders_count, 0) AS orders_count,
         CAST(original_price * quantity AS DECIMAL(38, 2)) AS total_spent
  FROM user_events WHERE original_price > 0 AND quantity > 0
),
labels AS (
  SELECT DISTINCT 'age_group' AS col, age_group AS label FROM clean
  UNION SELECT DISTINCT 'area', area FROM clean
  UNION SELECT DISTINCT 'gender', gender FROM clean
  UNION SELECT DISTINCT 'country', country FROM clean
),
codes AS (
  SELECT col, label, CAST(dense_rank() OVER (PARTITION BY col ORDER BY label) - 1 AS INTEGER) AS code
  FROM labels
),
profiles AS (
  SELECT user_id,
         first(age_group ORDER BY event_time ASC NULLS LAST, age_group) AS age_group,
         first(area ORDER BY event_time ASC NULLS LAST, area) AS area,
         first(gender ORDER BY event_time ASC NULLS LAST, gender) AS gender,
         first(country ORDER BY event_time ASC NULLS LAST, country) AS country,
         first(orders_count ORDER BY event_time ASC NULLS LAST, orders_count) AS orders_count,
         CAST(sum(total_spent) AS DECIMAL(38, 2)) AS total_spent
  FROM clean WHERE user_id IS NOT NULL
  GROUP BY user_id
)
SELECT p.user_id,
       a.code AS age_group_code, r.code AS area_code, g.code AS gender_code, c.code AS country_code,
       p.orders_count, p.total_spent
FROM profiles p
LEFT JOIN codes a ON a.col = 'age_group' AND a.label = p.age_group
LEFT JOIN codes r ON r.col = 'area' AND r.label = p.area
LEFT JOIN codes g ON g.col = 'gender' AND g.label = p.gender
LEFT JOIN codes c ON c.col = 'country' AND c.label = p.country
