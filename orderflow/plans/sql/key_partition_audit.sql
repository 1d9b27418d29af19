WITH decoded AS (
    SELECT 'orders' AS topic, partition_id, record_offset, record_key, order_id FROM $decoded_orders
    UNION ALL
    SELECT 'payments', partition_id, record_offset, record_key, order_id FROM $decoded_payments
), homes AS (
    SELECT order_id, partition_id FROM decoded WHERE topic = 'orders'
)
SELECT topic, partition_id, record_offset,
       CASE WHEN record_key IS NULL THEN 'no_key' ELSE 'wrong_key' END AS finding, order_id
FROM decoded
WHERE record_key IS NULL OR record_key <> encode(order_id)
UNION ALL
SELECT topic, partition_id, record_offset, 'other_partition', order_id
FROM decoded p
WHERE topic = 'payments'
  AND EXISTS (FROM homes h WHERE h.order_id = p.order_id)
  AND NOT EXISTS (FROM homes h WHERE h.order_id = p.order_id AND h.partition_id = p.partition_id)
