-- Twenty equal-width bins over the weekly totals; the maximum falls in the last bin.
WITH w AS (
  SELECT CAST(count(*) AS DOUBLE) AS v
  FROM shop_orders o JOIN order_items i ON o.id = i.order_id JOIN places p ON o.place_id = p.id
  WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
  GROUP BY o.place_id, i.item_id, date_trunc('week', make_timestamp(o.created * 1000000))
),
r AS (
  SELECT CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
         CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
  FROM w
),
bins AS (SELECT CAST(b AS INTEGER) AS bin FROM range(1, 21) t(b)),
edges AS (
  SELECT bin, lo + (bin - 1) * (hi - lo) / 20 AS lo, lo + bin * (hi - lo) / 20 AS hi FROM bins, r
)
SELECT e.bin, e.lo, e.hi,
       (SELECT count(*) FROM w WHERE w.v >= e.lo AND (w.v < e.hi OR (e.bin = 20 AND w.v <= e.hi))) AS n
FROM edges e
WHERE (SELECT count(*) FROM w) > 0
