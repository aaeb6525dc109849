-- Each shopper's three unbought catalog items with the most similar buyers to those of what they bought.
WITH b AS (
  SELECT DISTINCT user_id, item_id FROM user_events
  WHERE original_price > 0 AND quantity > 0 AND user_id IS NOT NULL AND item_id IS NOT NULL
),
n AS (SELECT item_id, count(*) AS n FROM b GROUP BY item_id),
s AS (
  SELECT x.item_id AS i, y.item_id AS j, count(*) / sqrt(CAST(any_value(nx.n) AS DOUBLE) * any_value(ny.n)) AS s
  FROM b x JOIN b y ON x.user_id = y.user_id AND x.item_id <> y.item_id
  JOIN n nx ON nx.item_id = x.item_id JOIN n ny ON ny.item_id = y.item_id
  WHERE x.item_id IN (SELECT item_id FROM menu_catalog WHERE price > 0)
  GROUP BY x.item_id, y.item_id
),
c AS (SELECT b.user_id, i AS item_id, round(sum(s), 6) AS score FROM b JOIN s ON s.j = b.item_id GROUP BY ALL),
r AS (
  SELECT c.*, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS item_rank
  FROM c ANTI JOIN b USING (user_id, item_id) WHERE score > 0
)
SELECT user_id, CAST(item_rank AS INTEGER) AS item_rank, item_id, score FROM r WHERE item_rank <= 3
