-- Sizes of the demand training stage.
WITH lines AS (
  SELECT o.place_id, i.item_id, o.created
  FROM shop_orders o JOIN order_items i ON o.id = i.order_id JOIN places p ON o.place_id = p.id
),
w AS (
  SELECT place_id, item_id, CAST(date_trunc('week', make_timestamp(created * 1000000)) AS DATE) AS week_starting,
         count(*) AS total_orders
  FROM lines WHERE item_id IS NOT NULL AND created IS NOT NULL GROUP BY ALL
)
SELECT (SELECT count(*) FROM lines) AS lines,
       (SELECT count(*) FROM w) AS weekly_rows,
       (SELECT count(*) FROM (SELECT DISTINCT place_id, item_id FROM w)) AS series,
       (SELECT count(DISTINCT week_starting) FROM w) AS spine_weeks,
       (SELECT count(*) FROM (SELECT DISTINCT place_id, item_id FROM w))
         * (SELECT count(DISTINCT week_starting) FROM w) AS dense_rows,
       (SELECT count(*) FROM (SELECT place_id, item_id FROM w GROUP BY ALL HAVING count(*) >= 20)) AS eligible_series
