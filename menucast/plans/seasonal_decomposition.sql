-- Additive decomposition with period 52 of every series on the observed spine (at least 104 weeks).
WITH w AS (
  SELECT o.place_id, i.item_id,
         CAST(date_trunc('week', make_timestamp(o.created * 1000000)) AS DATE) AS week_starting,
         count(*) AS total_orders
  FROM shop_orders o
  JOIN order_items i ON o.id = i.order_id
  JOIN places p ON o.place_id = p.id
  WHERE i.item_id IS NOT NULL AND o.created IS NOT NULL
  GROUP BY ALL
),
series AS (SELECT DISTINCT place_id, item_id FROM w),
spine AS (SELECT week_starting, CAST(row_number() OVER (ORDER BY week_starting) - 1 AS INTEGER) AS i FROM (SELECT DISTINCT week_starting FROM w)),
n AS (SELECT count(*) AS n FROM spine),
dense AS (
  SELECT s.place_id, s.item_id, sp.week_starting, sp.i, CAST(coalesce(w.total_orders, 0) AS DOUBLE) AS x
  FROM series s CROSS JOIN spine sp
  LEFT JOIN w ON w.place_id = s.place_id AND w.item_id = s.item_id AND w.week_starting = sp.week_starting
  WHERE (SELECT n FROM n) >= 104
),
trended AS (
  SELECT d.*,
         CASE WHEN d.i >= 26 AND d.i <= (SELECT n FROM n) - 1 - 26 THEN
           (SELECT sum(CASE WHEN abs(e.i - d.i) = 26 THEN 0.5 ELSE 1.0 END * e.x) / 52
            FROM dense e WHERE e.place_id = d.place_id AND e.item_id = d.item_id AND abs(e.i - d.i) <= 26)
         END AS trend
  FROM dense d
),
phases AS (
  SELECT place_id, item_id, i % 52 AS phase, avg(x - trend) AS s
  FROM trended WHERE trend IS NOT NULL GROUP BY ALL
),
centred AS (
  SELECT place_id, item_id, phase, s - avg(s) OVER (PARTITION BY place_id, item_id) AS seasonal FROM phases
)
SELECT t.place_id, t.item_id, t.week_starting, t.x AS observed, t.trend, c.seasonal,
       t.x - t.trend - c.seasonal AS resid
FROM trended t JOIN centred c ON c.place_id = t.place_id AND c.item_id = t.item_id AND c.phase = t.i % 52
