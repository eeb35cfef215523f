-- Row count and median per offer and per route (Offer ''), lead of a day or more.
WITH r AS (
    SELECT fabricator_guid, warehouse_guid, IsFromSupplier, item_guid || '#' || item_charac_guid AS Offer, lead
    FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
    WHERE lead > 0 AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL AND IsFromSupplier IS NOT NULL
)
SELECT fabricator_guid, warehouse_guid, IsFromSupplier, Offer, CAST(count(*) AS BIGINT) AS n,
       CAST(quantile_cont(lead, 0.5) AS DOUBLE) AS p50
FROM r WHERE Offer IS NOT NULL GROUP BY ALL
UNION ALL
SELECT fabricator_guid, warehouse_guid, IsFromSupplier, '' AS Offer, CAST(count(*) AS BIGINT) AS n,
       CAST(quantile_cont(lead, 0.5) AS DOUBLE) AS p50
FROM r GROUP BY fabricator_guid, warehouse_guid, IsFromSupplier
