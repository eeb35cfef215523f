-- Receipts on or after as_of 2026-03-02 minus 31 days, no upper bound.
SELECT date_receipt, date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid, IsFromSupplier FROM receipt_history WHERE date_receipt >= TIMESTAMP '2026-03-02 00:00:00' - INTERVAL 31 DAY
