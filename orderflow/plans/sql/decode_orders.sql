SELECT partition_id, record_offset, order_id, user_name, item, quantity, price, event_time
FROM $decoded_orders
