SELECT o.partition_id, o.record_offset, o.order_id, o.user_name, o.item, o.quantity, o.price, o.event_time
FROM $decoded_orders o ANTI JOIN $decoded_payments p
  ON p.order_id = o.order_id
 AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 3 MINUTE
WHERE o.event_time + INTERVAL 5 MINUTE < (SELECT max(event_time) FROM $decoded_orders)
  AND o.event_time + INTERVAL 5 MINUTE < (SELECT max(event_time) FROM $decoded_payments)
