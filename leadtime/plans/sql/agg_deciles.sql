-- Ten exact percentiles of lead time per route.
WITH g AS (
    SELECT fabricator_guid, warehouse_guid, quantile_cont(lead, [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]) AS q
    FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
    WHERE lead IS NOT NULL AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
    GROUP BY fabricator_guid, warehouse_guid
)
SELECT fabricator_guid, warehouse_guid, CAST(q[1] AS DOUBLE) AS "10", CAST(q[2] AS DOUBLE) AS "20", CAST(q[3] AS DOUBLE) AS "30", CAST(q[4] AS DOUBLE) AS "40", CAST(q[5] AS DOUBLE) AS "50", CAST(q[6] AS DOUBLE) AS "60", CAST(q[7] AS DOUBLE) AS "70", CAST(q[8] AS DOUBLE) AS "80", CAST(q[9] AS DOUBLE) AS "90", CAST(q[10] AS DOUBLE) AS "100" FROM g
