-- One sparse vector per shopper: value / scale at every non-zero feature, in index order.
WITH clean AS (
  SELECT user_id, item_id, quantity, event_time,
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
codes AS (SELECT col, label, dense_rank() OVER (PARTITION BY col ORDER BY label) - 1 AS code FROM labels),
profiles AS (
  SELECT user_id,
         first(age_group ORDER BY event_time ASC NULLS LAST, age_group) AS age_group,
         first(area ORDER BY event_time ASC NULLS LAST, area) AS area,
         first(gender ORDER BY event_time ASC NULLS LAST, gender) AS gender,
         first(country ORDER BY event_time ASC NULLS LAST, country) AS country,
         first(orders_count ORDER BY event_time ASC NULLS LAST, orders_count) AS orders_count,
         sum(total_spent) AS total_spent
  FROM clean WHERE user_id IS NOT NULL GROUP BY user_id
),
matrix AS (
  SELECT user_id, item_id, sum(quantity) AS q FROM clean
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
),
items AS (SELECT item_id, CAST(6 + row_number() OVER (ORDER BY item_id) - 1 AS INTEGER) AS feature_idx FROM (SELECT DISTINCT item_id FROM matrix)),
cells AS (
  SELECT p.user_id, 0 AS feature_idx, CAST(a.code AS DOUBLE) AS value FROM profiles p JOIN codes a ON a.col = 'age_group' AND a.label = p.age_group
  UNION ALL SELECT p.user_id, 1, CAST(a.code AS DOUBLE) FROM profiles p JOIN codes a ON a.col = 'area' AND a.label = p.area
  UNION ALL SELECT p.user_id, 2, CAST(a.code AS DOUBLE) FROM profiles p JOIN codes a ON a.col = 'gender' AND a.label = p.gender
  UNION ALL SELECT p.user_id, 3, CAST(a.code AS DOUBLE) FROM profiles p JOIN codes a ON a.col = 'country' AND a.label = p.country
  UNION ALL SELECT user_id, 4, CAST(orders_count AS DOUBLE) FROM profiles
  UNION ALL SELECT user_id, 5, CAST(total_spent AS DOUBLE) FROM profiles
  UNION ALL SELECT m.user_id, it.feature_idx, CAST(m.q AS DOUBLE) FROM matrix m JOIN items it USING (item_id)
),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM profiles),
stats AS (
  SELECT feature_idx, count(*) AS cells, sum(value) / (SELECT n FROM n) AS mean,
         min(value) AS lo, max(value) AS hi
  FROM cells GROUP BY feature_idx
),
spread AS (
  SELECT c.feature_idx,
         (sum((c.value - s.mean) * (c.value - s.mean)) + ((SELECT n FROM n) - s.cells) * s.mean * s.mean) / (SELECT n FROM n) AS var,
         CASE WHEN s.cells < (SELECT n FROM n) THEN least(s.lo, 0) ELSE s.lo END
           = CASE WHEN s.cells < (SELECT n FROM n) THEN greatest(s.hi, 0) ELSE s.hi END AS constant
  FROM cells c JOIN stats s USING (feature_idx) GROUP BY c.feature_idx, s.cells, s.mean, s.lo, s.hi
),
scaled AS (
  SELECT c.user_id, CAST(c.feature_idx AS INTEGER) AS feature_idx, c.value, s.mean,
         CASE WHEN p.constant THEN 1.0 ELSE sqrt(p.var) END AS scale,
         (c.value - s.mean) / CASE WHEN p.constant THEN 1.0 ELSE sqrt(p.var) END AS z
  FROM cells c JOIN stats s USING (feature_idx) JOIN spread p USING (feature_idx)
)
SELECT s.user_id,
       CAST(6 + (SELECT count(*) FROM items) AS INTEGER) AS size,
       coalesce(list(s.feature_idx ORDER BY s.feature_idx) FILTER (WHERE s.value <> 0), []) AS indices,
       coalesce(list(s.value / s.scale ORDER BY s.feature_idx) FILTER (WHERE s.value <> 0), []) AS "values"
FROM scaled s
GROUP BY s.user_id
