-- The latest-week report of every Monday of 2024, from orders before that day.
WITH counts AS (
    SELECT r.report_date, o.place_id, i.item_id, year(t.day) AS y,
           (dayofyear(t.day) + 6 - dayofweek(t.day)) // 7 AS w, count(*) AS n
    FROM (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2024-12-30', INTERVAL 7 DAY)) AS DATE) AS report_date) r
    JOIN shop_orders o ON o.created >= epoch(r.report_date) - 28 * 86400 AND o.created < epoch(r.report_date)
    JOIN LATERAL (SELECT CAST(make_timestamp(o.created * 1000000) AS DATE) AS day) t ON true
    JOIN order_items i ON i.order_id = o.id
    WHERE i.status = 'Fulfilled' AND o.place_id IS NOT NULL AND i.item_id IS NOT NULL
    GROUP BY ALL
)
SELECT report_date, place_id, item_id, n AS current_weekly_orders, y || '-W' || lpad(CAST(w AS VARCHAR), 2, '0') AS latest_week
FROM counts
QUALIFY row_number() OVER (PARTITION BY report_date, place_id, item_id ORDER BY y DESC, w DESC) = 1
