-- Exact median lead time per route over every row with a lead.
SELECT fabricator_guid, warehouse_guid, CAST(quantile_cont(lead, 0.5) AS DOUBLE) AS value
FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
WHERE lead IS NOT NULL AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
GROUP BY fabricator_guid, warehouse_guid
