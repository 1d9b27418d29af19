WITH newest AS (
    SELECT (SELECT date_trunc('millisecond', max(event_time)) FROM $decoded_orders) AS of_orders,
           (SELECT date_trunc('millisecond', max(event_time)) FROM $decoded_payments) AS of_payments
), marks AS (
    SELECT of_orders - INTERVAL 30 SECOND AS metrics_mark,
           CASE WHEN of_orders <= of_payments THEN of_orders WHEN of_payments < of_orders THEN of_payments END
               - INTERVAL 2 MINUTE AS join_mark
    FROM newest
)
SELECT 'total' AS state_kind, user_name AS held_key, window_start AS held_time, metrics_mark AS mark_time,
       order_count, revenue
FROM $topic_totals, marks
WHERE window_end > metrics_mark
UNION
SELECT 'order', order_id, event_time, join_mark, NULL, NULL
FROM $decoded_orders, marks
WHERE coalesce(event_time + INTERVAL 3 MINUTE > join_mark, true)
UNION
SELECT 'payment', order_id, event_time, join_mark, NULL, NULL
FROM $decoded_payments, marks
WHERE order_id IS NOT NULL AND coalesce(event_time > join_mark, true)
