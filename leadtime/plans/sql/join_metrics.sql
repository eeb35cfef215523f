-- Supplier routes with p50 and mean over rows of a day or more, null where there are none.
WITH s AS (
    SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history
    WHERE IsFromSupplier = 1 AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
),
routes AS (SELECT DISTINCT fabricator_guid, warehouse_guid FROM s),
m AS (
    SELECT fabricator_guid, warehouse_guid, quantile_cont(lead, 0.5) AS p50, avg(lead) AS mean
    FROM s WHERE lead > 0 GROUP BY fabricator_guid, warehouse_guid
)
SELECT r.fabricator_guid, r.warehouse_guid, CAST(m.p50 AS DOUBLE) AS p50, CAST(m.mean AS DOUBLE) AS mean
FROM routes r LEFT JOIN m USING (fabricator_guid, warehouse_guid)
