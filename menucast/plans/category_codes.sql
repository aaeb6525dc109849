-- Distinct labels of the four profile fields of clean events, numbered from 0 in code-point order.
WITH clean AS (
  SELECT coalesce(age_group, 'Unknown') AS age_group, coalesce(area, 'Unknown') AS area,
         coalesce(gender, 'Unknown') AS gender, coalesce(country, 'Unknown') AS country
  FROM user_events WHERE original_price > 0 AND quantity > 0
),
labels AS (
  SELECT DISTINCT 'age_group' AS "column", age_group AS label FROM clean
  UNION SELECT DISTINCT 'area', area FROM clean
  UNION SELECT DISTINCT 'gender', gender FROM clean
  UNION SELECT DISTINCT 'country', country FROM clean
)
SELECT "column", label,
       CAST(dense_rank() OVER (PARTITION BY "column" ORDER BY label) - 1 AS INTEGER) AS code
FROM labels
