WITH documents AS (
    SELECT topic, record_time, CASE WHEN json_valid(payload) THEN payload END AS doc FROM $records
), fields AS (
    SELECT topic, record_time, unnest(json_keys(doc)) AS field_name, unnest(json_type(doc, '$.*')) AS found
    FROM documents
    WHERE json_type(doc) = 'OBJECT'
)
SELECT topic, field_name,
       CASE WHEN found = 'VARCHAR' THEN 'string'
            WHEN found IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(found) END AS json_type,
       count(*) AS record_count, min(record_time) AS first_seen, max(record_time) AS last_seen,
       CASE topic WHEN 'orders' THEN field_name IN ('order_id', 'user', 'item', 'quantity', 'price')
                  ELSE field_name IN ('payment_id', 'order_id', 'amount', 'status') END AS is_declared
FROM fields
GROUP BY ALL
