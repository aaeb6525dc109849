-- Purchase events failing each check; repeats counted.
WITH e_dist AS (SELECT DISTINCT * FROM user_events)
SELECT 'null_user' AS "check", count(*) FILTER (WHERE user_id IS NULL) AS rows FROM user_events
UNION ALL SELECT 'null_item', count(*) FILTER (WHERE item_id IS NULL) FROM user_events
UNION ALL SELECT 'uncatalogued_item', count(*) FROM user_events
  WHERE item_id IS NOT NULL AND item_id NOT IN (SELECT item_id FROM menu_catalog WHERE item_id IS NOT NULL)
UNION ALL SELECT 'bad_quantity', count(*) FILTER (WHERE quantity IS NULL OR quantity <= 0) FROM user_events
UNION ALL SELECT 'bad_price', count(*) FILTER (WHERE original_price IS NULL OR original_price <= 0) FROM user_events
UNION ALL SELECT 'null_event_time', count(*) FILTER (WHERE event_time IS NULL) FROM user_events
UNION ALL SELECT 'repeated_row', (SELECT count(*) FROM user_events) - (SELECT count(*) FROM e_dist)
UNION ALL SELECT 'profile_conflict', count(*) FROM (
  SELECT user_id FROM user_events WHERE user_id IS NOT NULL AND age_group IS NOT NULL
  GROUP BY user_id HAVING count(DISTINCT age_group) > 1)
