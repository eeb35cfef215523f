-- Rows whose source is not the nil GUID and differs from the destination; nulls pass.
SELECT date_receipt, date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid, IsFromSupplier FROM receipt_history
WHERE coalesce(fabricator_guid <> '00000000-0000-0000-0000-000000000000', TRUE)
  AND coalesce(fabricator_guid <> warehouse_guid, TRUE)
