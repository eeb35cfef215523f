-- Rejected feed responses (record_index null) and rejected records of counted array bodies, with the reason.
WITH r AS (
    SELECT response_id, run_id, supply_type, page, landed_at,
           CASE WHEN supply_type = 'От поставщиков' THEN 1 WHEN supply_type = 'Со свободных остатков' THEN 0 END AS flag,
           CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END AS text,
           CASE WHEN json_valid(CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END)
                THEN CASE WHEN starts_with(body, chr(65279)) THEN substr(body, 2) ELSE body END ELSE 'null' END AS safe
    FROM feed_responses
),
ranked AS (
    SELECT *, CASE WHEN flag IS NULL THEN NULL
                   ELSE row_number() OVER (PARTITION BY run_id, supply_type, page, flag IS NULL ORDER BY landed_at, response_id) END AS rn
    FROM r
),
judged AS (
    SELECT *,
           CASE WHEN flag IS NULL THEN 'unknown_supply_type'
                WHEN rn > 1 THEN 'duplicate_landing'
                WHEN NOT (json_type(safe) = 'ARRAY'
                          AND coalesce(list_bool_and(list_transform(CAST(json_extract(safe, '$[*]') AS JSON[]), lambda x: json_type(x) = 'OBJECT')), TRUE))
                    THEN 'not_json_array' END AS reason
    FROM ranked
),
recs AS (
    SELECT response_id, run_id, unnest(CAST(json_extract(safe, '$[*]') AS JSON[])) AS e,
           unnest(range(CAST(json_array_length(safe) AS BIGINT))) AS idx
    FROM judged WHERE reason IS NULL
),
checked AS (
    SELECT response_id, run_id, CAST(idx AS INTEGER) AS record_index,
           CASE WHEN NOT coalesce(regexp_full_match(e ->> 'date_receipt', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                                  AND try_strptime(e ->> 'date_receipt', '%Y-%m-%dT%H:%M:%S') IS NOT NULL, FALSE)
                    THEN 'bad_date_receipt'
                WHEN (e ->> 'date_orders') IS NOT NULL
                     AND NOT coalesce(regexp_full_match(e ->> 'date_orders', '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}')
                                      AND try_strptime(e ->> 'date_orders', '%Y-%m-%dT%H:%M:%S') IS NOT NULL, FALSE)
                    THEN 'bad_date_orders' END AS reason
    FROM recs
)
SELECT response_id, run_id, CAST(NULL AS INTEGER) AS record_index, reason FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT response_id, run_id, record_index, reason FROM checked WHERE reason IS NOT NULL
