SELECT partition_id, record_offset, record_time, octet_length(record_value) AS value_bytes,
       count(*) OVER same_key - 1 AS superseded
FROM payment_topic
WHERE record_key IS NOT NULL
WINDOW same_key AS (PARTITION BY partition_id, record_key)
QUALIFY record_offset = max(record_offset) OVER same_key AND record_value IS NOT NULL
