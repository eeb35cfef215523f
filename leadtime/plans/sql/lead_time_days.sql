-- Lead time of every delivery in whole days.
SELECT date_receipt, date_orders, CAST(floor(date_diff('microsecond', date_orders, date_receipt) / 86400000000) AS INTEGER) AS lead FROM receipt_history
