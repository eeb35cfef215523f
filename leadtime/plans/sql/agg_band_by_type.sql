-- p50-p90 for supplier routes, p30-p70 for transfer routes, lead of a day or more, no window.
WITH g AS (
    SELECT fabricator_guid, warehouse_guid, IsFromSupplier, quantile_cont(lead, [0.3, 0.5, 0.7, 0.9]) AS q
    FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
    WHERE lead > 0 AND IsFromSupplier IN (0, 1) AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
    GROUP BY fabricator_guid, warehouse_guid, IsFromSupplier
)
SELECT fabricator_guid, warehouse_guid, IsFromSupplier,
       CAST(CASE WHEN IsFromSupplier = 1 THEN q[2] ELSE q[1] END AS DOUBLE) AS DaysFrom,
       CAST(CASE WHEN IsFromSupplier = 1 THEN q[4] ELSE q[3] END AS DOUBLE) AS DaysTo
FROM g
