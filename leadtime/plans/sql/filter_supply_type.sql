-- Supplier deliveries only.
SELECT date_receipt, date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid, IsFromSupplier FROM receipt_history WHERE IsFromSupplier = 1
