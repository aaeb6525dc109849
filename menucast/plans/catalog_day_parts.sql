-- Priced catalog rows with the day part of the UTC hour of their ISO-8601 availability time.
WITH parsed AS (
  SELECT *,
         regexp_extract(available_time,
           '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))?$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'frac', 'zone', 'sign', 'oh', 'om']) AS m,
         regexp_full_match(coalesce(available_time, ''),
           '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))?$') AS matched
  FROM menu_catalog
  WHERE price > 0
),
timed AS (
  SELECT *,
    CASE WHEN matched
          AND try_cast(m.y || '-' || m.mo || '-' || m.d AS DATE) IS NOT NULL
          AND TRY_CAST(m.h AS INTEGER) <= 23 AND TRY_CAST(m.mi AS INTEGER) <= 59 AND TRY_CAST(m.s AS INTEGER) <= 59
          AND (m.oh = '' OR (TRY_CAST(m.oh AS INTEGER) <= 23 AND TRY_CAST(m.om AS INTEGER) <= 59))
      THEN ((TRY_CAST(m.h AS INTEGER) * 60 + TRY_CAST(m.mi AS INTEGER)
             - CASE WHEN m.oh = '' THEN 0
                    ELSE (CASE WHEN m.sign = '-' THEN -1 ELSE 1 END)
                         * (TRY_CAST(m.oh AS INTEGER) * 60 + TRY_CAST(m.om AS INTEGER)) END) % 1440 + 1440) % 1440 // 60
    END AS utc_hour
  FROM parsed
)
SELECT item_id, title, price, currency_code, available_time,
       CASE WHEN utc_hour IS NULL THEN 'Unknown'
            WHEN utc_hour >= 18 THEN 'Evening'
            WHEN utc_hour >= 12 THEN 'Afternoon'
            WHEN utc_hour >= 5 THEN 'Morning'
            ELSE 'Night' END AS time_of_day
FROM timed
