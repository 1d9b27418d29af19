SELECT partition_id, record_offset, payment_id, order_id, amount, status, event_time
FROM $decoded_payments
