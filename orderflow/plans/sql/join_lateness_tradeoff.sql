WITH events AS (
    SELECT true AS is_order, order_id, event_time, arrived_at FROM $decoded_orders
    UNION ALL
    SELECT false, order_id, event_time, arrived_at FROM $decoded_payments
), timed AS MATERIALIZED (
    SELECT *, max(event_time) FILTER (is_order) OVER earlier AS newest_order,
           max(event_time) FILTER (NOT is_order) OVER earlier AS newest_payment
    FROM events
    WINDOW earlier AS (
        ORDER BY time_bucket(INTERVAL 10 SECOND, arrived_at)
        RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING
    )
), delays AS (
    SELECT unnest([0, 10, 30, 60, 120, 300, 900]) AS delay_seconds
), checked AS (
    SELECT *, event_time + to_seconds(delay_seconds) <= newest_order
              AND event_time + to_seconds(delay_seconds) <= newest_payment AS is_late
    FROM timed, delays
), pairs AS (
    SELECT delay_seconds, coalesce(o.is_late OR p.is_late, false) AS is_lost
    FROM checked o JOIN checked p USING (order_id, delay_seconds)
    WHERE o.is_order AND NOT p.is_order
      AND p.event_time BETWEEN o.event_time AND o.event_time + INTERVAL 3 MINUTE
)
SELECT delay_seconds, count(is_lost) AS total_pairs, count(*) FILTER (is_lost) AS lost_pairs
FROM delays LEFT JOIN pairs USING (delay_seconds)
GROUP BY ALL
