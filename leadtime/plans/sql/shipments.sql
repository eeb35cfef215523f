-- Receipts of a route less than six hours apart, as one shipment.
WITH rows AS (
    SELECT fabricator_guid AS PlacementFromId, warehouse_guid AS PlacementToId, CAST(IsFromSupplier AS INTEGER) AS IsFromSupplier, date_receipt
    FROM receipt_history
    WHERE date_diff('microsecond', date_orders, date_receipt) >= 86400000000
      AND IsFromSupplier IN (0, 1)
      AND fabricator_guid <> '00000000-0000-0000-0000-000000000000'
      AND fabricator_guid <> warehouse_guid
),
marked AS (
    SELECT *, CASE WHEN date_receipt - lag(date_receipt) OVER w < INTERVAL 6 HOUR THEN 0 ELSE 1 END AS begins
    FROM rows WINDOW w AS (PARTITION BY PlacementFromId, PlacementToId, IsFromSupplier ORDER BY date_receipt)
),
numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY PlacementFromId, PlacementToId, IsFromSupplier ORDER BY date_receipt) AS shipment FROM marked
)
SELECT PlacementFromId, PlacementToId, IsFromSupplier, min(date_receipt) AS first_receipt, max(date_receipt) AS last_receipt, count(*) AS units
FROM numbered GROUP BY PlacementFromId, PlacementToId, IsFromSupplier, shipment
