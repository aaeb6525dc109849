-- Shoppers by the month of their first purchase, and how many bought in each month since.
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', event_time AT TIME ZONE 'UTC') AS DATE) AS active_month
  FROM user_events WHERE original_price > 0 AND quantity > 0 AND user_id IS NOT NULL AND event_time IS NOT NULL
),
cohort AS (SELECT user_id, min(active_month) AS cohort_month FROM active GROUP BY user_id),
size AS (SELECT cohort_month, count(*) AS cohort_size FROM cohort GROUP BY cohort_month),
seen AS (SELECT cohort_month, active_month, count(*) AS n FROM active JOIN cohort USING (user_id) GROUP BY ALL),
calendar AS (
  SELECT cohort_month, cohort_size,
         unnest(range(0, date_diff('month', cohort_month, (SELECT max(active_month) FROM active)) + 1)) AS months_since
  FROM size
)
SELECT c.cohort_month, CAST(months_since AS INTEGER) AS months_since, cohort_size, coalesce(n, 0) AS active_shoppers,
       coalesce(n, 0) / CAST(cohort_size AS DOUBLE) AS retention
FROM calendar c LEFT JOIN seen s
  ON s.cohort_month = c.cohort_month AND s.active_month = CAST(c.cohort_month + to_months(CAST(months_since AS INTEGER)) AS DATE)
