-- Priced catalog rows with total quantity and distinct buyers over clean events; unsold items get 0.
WITH pop AS (
  SELECT item_id, sum(quantity) AS total_purchases, count(DISTINCT user_id) AS unique_users
  FROM user_events
  WHERE original_price > 0 AND quantity > 0 AND item_id IS NOT NULL
  GROUP BY item_id
),
parts AS (
  SELECT item_id, title, price, available_time FROM menu_catalog WHERE price > 0
),
timed AS (
  SELECT *,
    CASE WHEN regexp_full_match(coalesce(available_time, ''),
           '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))?$')
      THEN regexp_extract(available_time,
           '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))?$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'frac', 'zone', 'sign', 'oh', 'om']) END AS m
  FROM parts
),
hours AS (
  SELECT *,
    CASE WHEN m IS NOT NULL
          AND try_cast(m.y || '-' || m.mo || '-' || m.d AS DATE) IS NOT NULL
          AND TRY_CAST(m.h AS INTEGER) <= 23 AND TRY_CAST(m.mi AS INTEGER) <= 59 AND TRY_CAST(m.s AS INTEGER) <= 59
          AND (m.oh = '' OR (TRY_CAST(m.oh AS INTEGER) <= 23 AND TRY_CAST(m.om AS INTEGER) <= 59))
      THEN ((TRY_CAST(m.h AS INTEGER) * 60 + TRY_CAST(m.mi AS INTEGER)
             - CASE WHEN m.oh = '' THEN 0
                    ELSE (CASE WHEN m.sign = '-' THEN -1 ELSE 1 END)
                         * (TRY_CAST(m.oh AS INTEGER) * 60 + TRY_CAST(m.om AS INTEGER)) END) % 1440 + 1440) % 1440 // 60
    END AS utc_hour
  FROM timed
)
SELECT h.item_id, h.title, h.price,
       CASE WHEN utc_hour IS NULL THEN 'Unknown'
            WHEN utc_hour >= 18 THEN 'Evening'
            WHEN utc_hour >= 12 THEN 'Afternoon'
            WHEN utc_hour >= 5 THEN 'Morning'
            ELSE 'Night' END AS time_of_day,
       coalesce(p.total_purchases, 0) AS total_purchases,
       coalesce(p.unique_users, 0) AS unique_users
FROM hours h LEFT JOIN pop p ON p.item_id = h.item_id
