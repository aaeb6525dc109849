-- Catalog rows failing each check.
SELECT 'bad_price' AS "check", count(*) FILTER (WHERE price IS NULL OR price <= 0) AS rows FROM menu_catalog
UNION ALL SELECT 'repeated_item_id', count(*) - count(DISTINCT item_id) FROM menu_catalog
UNION ALL SELECT 'null_title', count(*) FILTER (WHERE title IS NULL) FROM menu_catalog
UNION ALL SELECT 'unknown_time', count(*) FROM (
  SELECT regexp_extract(available_time,
           '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))?$',
           ['y', 'mo', 'd', 'h', 'mi', 's', 'frac', 'zone', 'sign', 'oh', 'om']) AS m,
         regexp_full_match(coalesce(available_time, ''),
           '^(\d{4})-(\d{2})-(\d{2})[T ](\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|([+-])(\d{2}):(\d{2}))?$') AS matched
  FROM menu_catalog
) WHERE NOT (matched
          AND try_cast(m.y || '-' || m.mo || '-' || m.d AS DATE) IS NOT NULL
          AND TRY_CAST(m.h AS INTEGER) <= 23 AND TRY_CAST(m.mi AS INTEGER) <= 59 AND TRY_CAST(m.s AS INTEGER) <= 59
          AND (m.oh = '' OR (TRY_CAST(m.oh AS INTEGER) <= 23 AND TRY_CAST(m.om AS INTEGER) <= 59)))
UNION ALL SELECT 'non_usd', count(*) FILTER (WHERE currency_code IS NULL OR currency_code <> 'USD') FROM menu_catalog
