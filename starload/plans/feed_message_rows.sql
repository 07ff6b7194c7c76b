-- Each distinct message of the change feed with its delivery time, parsed by its topic's table, with a reject reason.
WITH m AS (SELECT DISTINCT ON (msg_topic, msg_partition, msg_offset) * FROM ecom_feed),
k AS (
    SELECT *,
           coalesce(CASE WHEN json_valid(msg_value) THEN json_type(msg_value) = 'OBJECT' END, false)
               AND msg_topic IN ('ecom.customer', 'ecom.customer_address') AS is_object,
           CASE msg_topic WHEN 'ecom.customer' THEN '$.customer_id' ELSE '$.customer_address_id' END AS key_path,
           CASE msg_topic WHEN 'ecom.customer' THEN '$.customer_updated_at' ELSE '$.customer_address_updated_at' END AS stamp_path
    FROM m
),
p AS (
    SELECT *,
           CASE WHEN is_object AND coalesce(json_type(msg_value, key_path) IN ('UBIGINT', 'BIGINT'), false)
                THEN CAST(json_extract(msg_value, key_path) AS BIGINT) END AS entity_id,
           CASE WHEN is_object AND coalesce(json_type(msg_value, '$.batch_id') IN ('UBIGINT', 'BIGINT'), false) THEN CAST(json_extract(msg_value, '$.batch_id') AS BIGINT) END AS batch_id,
           CASE WHEN is_object THEN TRY_CAST(json_extract_string(msg_value, stamp_path) AS TIMESTAMP) END AS updated_at
    FROM k
)
SELECT msg_topic, msg_partition, msg_offset, entity_id, batch_id, updated_at,
       CASE WHEN NOT is_object THEN 'unparsable' WHEN entity_id IS NULL OR batch_id IS NULL THEN 'bad_key' END AS reject_reason,
       msg_timestamp
FROM p
