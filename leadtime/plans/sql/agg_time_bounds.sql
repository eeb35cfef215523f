-- Earliest and latest receipt and the row count.
SELECT min(date_receipt) AS first_receipt, max(date_receipt) AS last_receipt, CAST(count(*) AS BIGINT) AS rows
FROM receipt_history
