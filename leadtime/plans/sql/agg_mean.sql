-- Row count and mean lead time per route.
SELECT fabricator_guid, warehouse_guid, CAST(count(*) AS BIGINT) AS n, CAST(avg(lead) AS DOUBLE) AS mean
FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
WHERE lead IS NOT NULL AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
GROUP BY fabricator_guid, warehouse_guid
