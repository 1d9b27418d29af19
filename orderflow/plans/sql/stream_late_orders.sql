SELECT partition_id, record_offset, order_id, user_name, event_time, progress - INTERVAL 30 SECOND AS mark_time
FROM $half_hour_batches
WHERE window_start + INTERVAL 1 MINUTE <= mark_time
