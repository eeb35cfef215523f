-- Rows of each watched route under each of its names, with the order-to-receipt interval.
SELECT w.route_name, h.date_receipt, h.date_orders, h.warehouse_id, h.warehouse_guid, h.fabricator_id,
       h.fabricator_guid, h.IsFromSupplier, h.date_receipt - h.date_orders AS difference
FROM receipt_history h JOIN route_watchlist w
  ON w.fabricator_guid = h.fabricator_guid AND w.warehouse_guid = h.warehouse_guid
