-- Distinct values, null included, of the flag and of the source.
SELECT DISTINCT 'IsFromSupplier' AS column_name, CAST(IsFromSupplier AS VARCHAR) AS value FROM receipt_history
UNION ALL
SELECT DISTINCT 'fabricator_guid' AS column_name, fabricator_guid AS value FROM receipt_history
