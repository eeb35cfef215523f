-- Integer value of every distinct warehouse code text.
SELECT warehouse_id,
       CASE WHEN regexp_matches(warehouse_id, '^ *[+-]?[0-9]+ *$') THEN TRY_CAST(trim(warehouse_id) AS INTEGER) END
           AS warehouse_code
FROM (SELECT DISTINCT warehouse_id FROM receipt_history WHERE warehouse_id IS NOT NULL)
