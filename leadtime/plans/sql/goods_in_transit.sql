-- Units ordered, received and on their way at the end of every day with either, per route.
WITH units AS (
    SELECT fabricator_guid AS PlacementFromId, warehouse_guid AS PlacementToId, CAST(IsFromSupplier AS INTEGER) AS IsFromSupplier,
           CAST(date_orders AS DATE) AS ordered_on, CAST(date_receipt AS DATE) AS received_on
    FROM receipt_history
    WHERE date_diff('microsecond', date_orders, date_receipt) >= 86400000000
      AND IsFromSupplier IN (0, 1)
      AND fabricator_guid <> '00000000-0000-0000-0000-000000000000'
      AND fabricator_guid <> warehouse_guid
),
days AS (
    SELECT ordered_on AS day, PlacementFromId, PlacementToId, IsFromSupplier FROM units
    UNION
    SELECT received_on, PlacementFromId, PlacementToId, IsFromSupplier FROM units
)
SELECT d.day, d.PlacementFromId, d.PlacementToId, d.IsFromSupplier,
       count(*) FILTER (u.ordered_on = d.day) AS ordered,
       count(*) FILTER (u.received_on = d.day) AS received,
       count(*) FILTER (u.ordered_on <= d.day AND u.received_on > d.day) AS in_transit
FROM days d JOIN units u USING (PlacementFromId, PlacementToId, IsFromSupplier)
GROUP BY d.day, d.PlacementFromId, d.PlacementToId, d.IsFromSupplier
