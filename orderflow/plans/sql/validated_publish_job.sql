SELECT outbox_id, kind || 's' AS topic, payload ->> 'order_id' AS record_key,
       payload AS record_value, created_at AS record_time
FROM $checked_outbox
WHERE reason IS NULL
