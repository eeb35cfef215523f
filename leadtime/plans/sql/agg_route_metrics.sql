-- Unclamped p50, p90 and mean per supplier route and integer warehouse code.
SELECT fabricator_guid, warehouse_guid, TRY_CAST(trim(warehouse_id) AS INTEGER) AS warehouse_id,
       CAST(quantile_cont(lead, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(lead, 0.9) AS DOUBLE) AS p90,
       CAST(avg(lead) AS DOUBLE) AS mean
FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
WHERE IsFromSupplier = 1 AND lead > 0 AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
  AND regexp_matches(warehouse_id, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(warehouse_id) AS INTEGER) IS NOT NULL
GROUP BY ALL
