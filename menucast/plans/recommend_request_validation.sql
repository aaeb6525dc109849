-- Id and list-length checks of every recommendation request row.
SELECT customer_id, top_n,
       CAST(least(coalesce(top_n, 3), 10) AS INTEGER) AS effective_top_n,
       CASE WHEN customer_id IS NULL OR least(coalesce(top_n, 3), 10) < 1 THEN 'invalid_request' ELSE 'ok' END AS status,
       CASE WHEN customer_id IS NULL THEN 'missing_customer'
            WHEN least(coalesce(top_n, 3), 10) < 1 THEN 'bad_top_n' END AS reason
FROM recommend_requests
