SELECT partition_id, record_offset, record_key, arrived_at, octet_length(record_value) AS value_bytes,
       doc ->> 'payment_id' AS payment_id,
       doc ->> 'order_id' AS order_id,
       CASE WHEN json_type(doc, 'amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                 OR (doc ->> 'amount') IN ('NaN', 'Infinity', '-Infinity')
            THEN CAST(doc ->> 'amount' AS DOUBLE) END AS amount,
       doc ->> 'status' AS status,
       record_time AS event_time
FROM $lenient_records
WHERE topic = 'payments' AND (doc ->> 'payment_id') IS NOT NULL
