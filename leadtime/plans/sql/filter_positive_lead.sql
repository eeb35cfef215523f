-- History rows with a lead of at least one whole day, plus the lead.
SELECT date_receipt, date_orders, warehouse_id, warehouse_guid, fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid, IsFromSupplier, lead FROM (SELECT *, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history) WHERE lead > 0
