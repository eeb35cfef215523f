-- Rows with each issue per source, out of all of its rows.
WITH spellings AS (
    SELECT translate(trim(fabricator_guid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
    FROM receipt_history GROUP BY plain HAVING count(DISTINCT fabricator_guid) > 1
),
tested AS (
    SELECT fabricator_guid, date_receipt, unnest([
        CASE WHEN date_orders IS NULL THEN 'no_order_date' END,
        CASE WHEN date_diff('microsecond', date_orders, date_receipt) < 86400000000 THEN 'under_a_day' END,
        CASE WHEN fabricator_guid IS NULL THEN 'no_source' END,
        CASE WHEN warehouse_guid IS NULL THEN 'no_destination' END,
        CASE WHEN fabricator_guid = '00000000-0000-0000-0000-000000000000' THEN 'nil_source' END,
        CASE WHEN fabricator_guid = warehouse_guid THEN 'self_route' END,
        CASE WHEN IsFromSupplier IS NULL OR IsFromSupplier NOT IN (0, 1) THEN 'unknown_supply_type' END,
        CASE WHEN item_guid IS NULL OR item_charac_guid IS NULL THEN 'no_offer' END,
        CASE WHEN warehouse_id IS NULL OR NOT regexp_full_match(warehouse_id, ' *[+-]?[0-9]+ *')
                  OR TRY_CAST(trim(warehouse_id) AS INTEGER) IS NULL THEN 'bad_warehouse_code' END,
        CASE WHEN translate(trim(fabricator_guid, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                  IN (SELECT plain FROM spellings) THEN 'several_spellings' END
    ]) AS issue
    FROM receipt_history
),
totals AS (SELECT fabricator_guid, count(*) AS total FROM receipt_history GROUP BY fabricator_guid)
SELECT t.fabricator_guid AS PlacementFromId, t.issue, count(*) AS n, any_value(s.total) AS total,
       min(t.date_receipt) AS first_receipt, max(t.date_receipt) AS last_receipt
FROM tested t JOIN totals s ON t.fabricator_guid IS NOT DISTINCT FROM s.fabricator_guid
WHERE t.issue IS NOT NULL
GROUP BY t.fabricator_guid, t.issue
