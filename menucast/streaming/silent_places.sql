-- Order times of known places after which seven days or more passed without an order, up to 2024-12-30.
WITH o AS (
  SELECT DISTINCT place_id, created FROM shop_orders WHERE created IS NOT NULL AND created <> 0 AND place_id IN (SELECT id FROM places)
),
g AS (SELECT *, lead(created) OVER (PARTITION BY place_id ORDER BY created) AS resumed FROM o)
SELECT place_id, make_timestamp(created * 1000000) AS silent_since, make_timestamp((created + 604800) * 1000000) AS alert_time,
       make_timestamp(resumed * 1000000) AS resumed_at
FROM g WHERE coalesce(resumed, epoch(TIMESTAMP '2024-12-30')) - created >= 604800
