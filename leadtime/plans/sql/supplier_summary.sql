-- Unclamped n, p50, p90 and mean per supplier route and warehouse code as text.
SELECT fabricator_guid, warehouse_guid, warehouse_id, CAST(count(*) AS BIGINT) AS n,
       CAST(quantile_cont(lead, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(lead, 0.9) AS DOUBLE) AS p90,
       CAST(avg(lead) AS DOUBLE) AS mean
FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
WHERE IsFromSupplier = 1 AND lead IS NOT NULL
  AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL AND warehouse_id IS NOT NULL
GROUP BY fabricator_guid, warehouse_guid, warehouse_id
