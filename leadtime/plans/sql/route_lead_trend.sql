-- Weekly n, p50 and p90 lead time per valid supplier route, by the Monday of the receipt week.
WITH kept AS (
    SELECT fabricator_guid, warehouse_guid,
           CAST(date_trunc('week', CAST(date_receipt AS DATE)) AS DATE) AS week_start,
           floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS lead
    FROM receipt_history
    WHERE IsFromSupplier = 1 AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
      AND fabricator_guid <> '00000000-0000-0000-0000-000000000000' AND fabricator_guid <> warehouse_guid
)
SELECT fabricator_guid, warehouse_guid, week_start, CAST(count(*) AS BIGINT) AS n,
       CAST(quantile_cont(lead, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(lead, 0.9) AS DOUBLE) AS p90
FROM kept WHERE lead > 0
GROUP BY fabricator_guid, warehouse_guid, week_start
