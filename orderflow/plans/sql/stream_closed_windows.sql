SELECT window_start, window_end, user_name, order_count, revenue
FROM $topic_totals
WHERE window_end <= (SELECT max(event_time) - INTERVAL 30 SECOND FROM $decoded_orders)
