-- The 15 earliest receipts, ties broken by every other column, nulls last.
SELECT date_receipt, date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid, IsFromSupplier FROM receipt_history
ORDER BY date_receipt ASC NULLS LAST, date_orders ASC NULLS LAST, warehouse_id ASC NULLS LAST,
         warehouse_guid ASC NULLS LAST, fabricator_id ASC NULLS LAST, fabricator_guid ASC NULLS LAST,
         item_id ASC NULLS LAST, item_guid ASC NULLS LAST, item_charac_id ASC NULLS LAST,
         item_charac_guid ASC NULLS LAST, IsFromSupplier ASC NULLS LAST
LIMIT 15
