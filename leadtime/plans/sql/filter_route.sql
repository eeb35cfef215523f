-- Rows of the watched route named 'центр → склад 2'.
SELECT date_receipt, date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid, IsFromSupplier FROM receipt_history h
WHERE EXISTS (SELECT 1 FROM route_watchlist w WHERE w.route_name = 'центр → склад 2'
              AND w.fabricator_guid = h.fabricator_guid AND w.warehouse_guid = h.warehouse_guid)
