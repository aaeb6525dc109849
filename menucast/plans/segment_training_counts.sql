-- Sizes of the segment training stage.
WITH clean AS (SELECT * FROM user_events WHERE original_price > 0 AND quantity > 0),
matrix AS (
  SELECT user_id, item_id, sum(quantity) AS q FROM clean
  WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY ALL
)
SELECT (SELECT count(*) FROM clean) AS events,
       (SELECT count(DISTINCT user_id) FROM clean) AS users,
       (SELECT count(DISTINCT item_id) FROM matrix) AS matrix_items,
       6 + (SELECT count(DISTINCT item_id) FROM matrix) AS features,
       (SELECT count(*) FROM menu_catalog WHERE price > 0) AS catalog_items,
       (SELECT count(*) FROM matrix) AS matrix_cells
