-- Raw date texts of every object of every JSON-array body (after one leading byte-order mark), parsed strictly.
WITH r AS (
    SELECT response_id, CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS text,
           CASE WHEN json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)
                THEN CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END ELSE 'null' END AS safe
    FROM feed_responses
),
good AS (
    SELECT response_id, text, safe FROM r
    WHERE json_type(safe) = 'ARRAY'
      AND coalesce(list_bool_and(list_transform(CAST(json_extract(safe, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')), TRUE)
),
recs AS (
    SELECT response_id, unnest(CAST(json_extract(safe, '$[*]') AS JSON[])) AS e,
           unnest(range(CAST(json_array_length(safe) AS BIGINT))) AS idx
    FROM good
),
t AS (
    SELECT response_id, CAST(idx AS INTEGER) AS record_index,
           CASE WHEN json_type(e, '$.date_receipt') = 'VARCHAR' THEN e ->> 'date_receipt' END AS date_receipt_text,
           CASE WHEN json_type(e, '$.date_orders') = 'VARCHAR' THEN e ->> 'date_orders' END AS date_orders_text
    FROM recs
)
SELECT response_id, record_index,
       date_receipt_text,
       CAST(CASE WHEN regexp_full_match(date_receipt_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(date_receipt_text, '%Y-%m-%dT%H:%M:%S') END AS TIMESTAMP) AS date_receipt,
       date_orders_text,
       CAST(CASE WHEN regexp_full_match(date_orders_text, '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN try_strptime(date_orders_text, '%Y-%m-%dT%H:%M:%S') END AS TIMESTAMP) AS date_orders
FROM t
