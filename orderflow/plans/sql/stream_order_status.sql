WITH placed AS (
    SELECT order_id, min(event_time) AS ordered_at FROM $decoded_orders GROUP BY ALL
), paid AS (
    SELECT order_id, count(DISTINCT payment_id) AS attempts, bool_or(status = 'success') AS is_paid,
           last(status ORDER BY event_time, partition_id, record_offset) AS last_status,
           max(event_time) AS last_payment_at
    FROM $decoded_payments
    WHERE order_id IS NOT NULL
    GROUP BY ALL
)
SELECT order_id, ordered_at, coalesce(attempts, 0) AS attempts, last_status, last_payment_at,
       CASE WHEN ordered_at IS NULL THEN 'orphan'
            WHEN last_payment_at IS NULL THEN 'unpaid'
            WHEN is_paid THEN 'paid'
            ELSE 'open' END AS order_state
FROM placed FULL JOIN paid USING (order_id)
