-- Gaussian kernel density of the weekly totals on 200 grid points, Scott's bandwidth.
WITH w AS (
  SELECT CAST(count(*) AS DOUBLE) AS v
  FROM shop_orders o JOIN order_items i ON o.id = i.order_id JOIN places p ON o.place_id = p.id
  WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
  GROUP BY o.place_id, i.item_id, date_trunc('week', make_timestamp(o.created * 1000000))
),
s AS (
  SELECT count(*) AS n, min(v) AS vmin, max(v) AS vmax, count(DISTINCT v) AS k,
         stddev_samp(v) * pow(count(*), -0.2) AS h
  FROM w
),
grid AS (
  SELECT CAST(i AS INTEGER) AS i, vmin - 3 * h + i * ((vmax + 3 * h) - (vmin - 3 * h)) / 199 AS x, n, h
  FROM range(0, 200) t(i), s WHERE k >= 2
)
SELECT g.i, g.x, sum(exp(-(g.x - w.v) * (g.x - w.v) / (2 * g.h * g.h))) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM grid g, w
GROUP BY g.i, g.x, g.n, g.h
