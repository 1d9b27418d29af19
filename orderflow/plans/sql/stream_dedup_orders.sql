SELECT order_id, user_name, item, quantity, price, event_time, partition_id, record_offset
FROM $decoded_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, partition_id, record_offset) = 1
