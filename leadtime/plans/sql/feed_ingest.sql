-- Valid records of counted feed responses: known label, earliest landing per run, type and page,
-- a JSON array of objects after one leading byte-order mark, a real ISO receipt date and a valid or null order date.
WITH r AS (
    SELECT response_id, run_id, supply_type, page, landed_at,
           CASE WHEN supply_type = 'От поставщиков' THEN 1 WHEN supply_type = 'Со свободных остатков' THEN 0 END AS flag,
           CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS text,
           CASE WHEN json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)
                THEN CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END ELSE 'null' END AS safe
    FROM feed_responses
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run_id, supply_type, page ORDER BY landed_at, response_id) AS rn
    FROM r WHERE flag IS NOT NULL
),
good AS (
    SELECT response_id, run_id, flag, CAST(json_extract(safe, '$[*]') AS JSON[]) AS elems
    FROM ranked
    WHERE rn = 1 AND json_type(safe) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(safe, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')), TRUE)
),
recs AS (
    SELECT response_id, run_id, flag, unnest(elems) AS e FROM good
),
fields AS (
    SELECT response_id, run_id, flag,
           e ->> 'date_receipt' AS dr, e ->> 'date_orders' AS dorder,
           e ->> 'warehouse_id' AS warehouse_id, e ->> 'warehouse_guid' AS warehouse_guid,
           e ->> 'fabricator_id' AS fabricator_id, e ->> 'fabricator_guid' AS fabricator_guid,
           e ->> 'item_id' AS item_id, e ->> 'item_guid' AS item_guid,
           e ->> 'item_charac_id' AS item_charac_id, e ->> 'item_charac_guid' AS item_charac_guid
    FROM recs
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(dr, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(dr, '%Y-%m-%dT%H:%M:%S') END AS date_receipt,
           CASE WHEN regexp_full_match(dorder, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(dorder, '%Y-%m-%dT%H:%M:%S') END AS date_orders
    FROM fields
)
SELECT response_id, run_id, CAST(date_receipt AS TIMESTAMP) AS date_receipt, CAST(date_orders AS TIMESTAMP) AS date_orders,
       warehouse_id, warehouse_guid, fabricator_id, fabricator_guid, item_id, item_guid, item_charac_id, item_charac_guid,
       CAST(flag AS INTEGER) AS IsFromSupplier
FROM parsed
WHERE date_receipt IS NOT NULL AND (dorder IS NULL OR date_orders IS NOT NULL)
