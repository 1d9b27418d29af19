SELECT partition_id, record_offset, record_key, arrived_at, octet_length(record_value) AS value_bytes,
       doc ->> 'order_id' AS order_id,
       doc ->> 'user' AS user_name,
       doc ->> 'item' AS item,
       CASE WHEN json_type(doc, 'quantity') IN ('BIGINT', 'UBIGINT')
            THEN TRY_CAST(doc ->> 'quantity' AS INTEGER) END AS quantity,
       CASE WHEN json_type(doc, 'price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR (doc ->> 'price') IN ('NaN', 'Infinity', '-Infinity')
            THEN CAST(doc ->> 'price' AS DOUBLE) END AS price,
       record_time AS event_time
FROM $lenient_records
WHERE topic = 'orders' AND (doc ->> 'order_id') IS NOT NULL
