-- Key and horizon checks of every forecast request row.
SELECT place_id, item_id, steps,
       CAST(coalesce(steps, 12) AS INTEGER) AS effective_steps,
       CASE WHEN place_id IS NULL OR item_id IS NULL OR coalesce(steps, 12) < 1
            THEN 'invalid_request' ELSE 'ok' END AS status,
       CASE WHEN place_id IS NULL THEN 'missing_place'
            WHEN item_id IS NULL THEN 'missing_item'
            WHEN coalesce(steps, 12) < 1 THEN 'bad_steps' END AS reason
FROM forecast_requests
