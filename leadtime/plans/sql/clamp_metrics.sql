-- Route metrics clamped: mean raised to the median, p90 raised to that.
WITH m AS (
    SELECT fabricator_guid, warehouse_guid, TRY_CAST(trim(warehouse_id) AS INTEGER) AS warehouse_id,
           quantile_cont(lead, 0.5) AS p50, quantile_cont(lead, 0.9) AS p90, avg(lead) AS mean
    FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history)
    WHERE IsFromSupplier = 1 AND lead > 0 AND fabricator_guid IS NOT NULL AND warehouse_guid IS NOT NULL
      AND regexp_matches(warehouse_id, '^ *[+-]?[0-9]+ *$') AND TRY_CAST(trim(warehouse_id) AS INTEGER) IS NOT NULL
    GROUP BY ALL
)
SELECT fabricator_guid, warehouse_guid, warehouse_id, CAST(p50 AS DOUBLE) AS p10Dates,
       CAST(greatest(p50, mean) AS DOUBLE) AS lowDates, CAST(greatest(p90, greatest(p50, mean)) AS DOUBLE) AS highDates
FROM m
