-- Smoothed size and chance of sales for series with fewer than 20 weeks of sales, as weighted sums.
WITH w AS (
  SELECT o.place_id, i.item_id, CAST(date_trunc('week', make_timestamp(o.created * 1000000)) AS DATE) AS week_starting, count(*) AS n
  FROM shop_orders o JOIN order_items i ON o.id = i.order_id JOIN places p ON o.place_id = p.id
  WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
  GROUP BY ALL
),
spine AS (SELECT week_starting, row_number() OVER (ORDER BY week_starting) AS pos FROM (SELECT DISTINCT week_starting FROM w)),
sale AS (
  SELECT w.*, pos, row_number() OVER (PARTITION BY place_id, item_id ORDER BY pos) AS j FROM w JOIN spine USING (week_starting)
),
series AS (
  SELECT place_id, item_id, count(*) AS k, avg(n) AS mean, max(week_starting) AS last_sale_week,
         (SELECT max(pos) FROM spine) - min(pos) + 1.0 AS weeks
  FROM sale GROUP BY place_id, item_id HAVING count(*) < 20
),
smoothed AS (
  SELECT place_id, item_id, k, last_sale_week, mean * pow(0.9, k) + 0.1 * sum(n * pow(0.9, k - j)) AS size,
         k / weeks * pow(0.9, weeks) + 0.1 * sum(pow(0.9, (SELECT max(pos) FROM spine) - pos)) AS chance
  FROM series JOIN sale USING (place_id, item_id) GROUP BY place_id, item_id, k, last_sale_week, mean, weeks
)
SELECT place_id, item_id, k AS nonzero_weeks, last_sale_week, size, chance, size * chance AS weekly_forecast FROM smoothed
